from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random
from unittest.mock import patch

import pytest

from pitledger.llm import mixing
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import rows


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = Fraction(2 * sizes[name])
            del uncapped_weights[name]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents skewed towards one source, including an empty source, nulls and a long text."""
    rng = Random(0)
    sources = [
        *["big"] * 200,
        *rng.choices(["B", "a", "é", "\uffff", "𝒵", None], k=150),
    ]
    texts = [generate_text(rng.randrange(1, 60), seed) for seed in range(len(sources))]
    ids = [*range(len(sources)), None, 0, 0, 1000, 1001]
    texts += [generate_text(7), texts[0], generate_text(9), None, generate_text(20_000)]
    sources += ["a", "big", "a", "empty", "big"]
    return with_conflicting_columns(
        documents(spark, texts, ids, source=sources), "weight", "target"
    )


@pytest.fixture(scope="module")
def planned(docs):
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs))


def test_each_source_meets_its_redistributed_target(docs, planned):
    sizes = Counter()
    sampled_words = Counter()
    plan_rows = planned.collect()
    for row in docs.collect():
        sizes[row.source] += len(words_of(row.text))
    targets = compute_expected_targets(sizes)

    assert len(plan_rows) == docs.count()
    for plan_row in plan_rows:
        assert plan_row.source_size == sizes[plan_row.source]
        assert plan_row.target == pytest.approx(
            float(targets[plan_row.source]), rel=1e-12
        )
        assert 0 <= plan_row.taken <= 2 * plan_row.size
        sampled_words[plan_row.source] += plan_row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)
    truncated_counts = Counter(
        plan_row.source
        for plan_row in plan_rows
        if plan_row.size and plan_row.taken % plan_row.size
    )
    assert max(truncated_counts.values()) == 1


def test_plan_is_independent_of_partitioning_and_uses_no_python_workers(
    docs, planned, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    with patch(
        "pyspark.core.rdd._prepare_for_python_RDD", side_effect=AssertionError("Python")
    ):
        rerun_df = mixing.plan_mix(docs.repartition(7), mixing.cyclic_weights(docs))
    assert rows(rerun_df) == rows(planned)


def test_mix_matches_planned_word_counts_and_preserves_columns(docs, planned):
    mixed_df = mixing.mix(docs, mixing.cyclic_weights(docs))
    word_counts, expected = Counter(), Counter()
    for row in mixed_df.collect():
        word_counts[row.doc_id, row.source, row.size] += len(words_of(row.text))
    for plan_row in planned.collect():
        expected[plan_row.doc_id, plan_row.source, "mine"] += plan_row.taken
    assert mixed_df.columns == docs.columns
    assert word_counts == expected


def test_mix_drops_unweighted_sources_and_repeats_documents_across_epochs(spark):
    docs = documents(spark, ["a b\nc d", "e f g h"], source=["wanted", "other"])
    weights_df = spark.createDataFrame(
        [("wanted", 0.3), ("absent", 1.0)], ["source", "weight"]
    )
    mixed_df = mixing.mix(docs, weights_df, share=11 / 8, max_epochs=3)
    assert rows(mixed_df, "text") == [("a b\nc",), ("a b\nc d",), ("a b\nc d",)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], source=[])
    assert mixing.mix(docs, mixing.cyclic_weights(docs)).collect() == []
