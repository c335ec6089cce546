"""Tests for document quality filtering. The low-quality texts defined here are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitledger.llm import quality
from pitledger.llm.logistic import SparseRows, fit_calibrated, sigmoid
from pitledger.llm.ragged import Ragged
from pitledger.tables import read_table
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import rows, values
from tests.support.plans import get_physical_plan

ZERO_WEIGHT_MODEL = quality.QualityModel(np.zeros(1 << quality.FEATURE_BITS), 0.0)


def statistics_by_brute_force(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, quality int")


def make_spam_text(text: str) -> str:
    return text.upper().replace(" ", "!! ")


def test_statistics_and_base_rules_match_brute_force(spark):
    five_gram = generate_text(5, seed=1)
    texts = [
        *(None, "", " \n \n ", generate_text(9), generate_text(10)),
        f"{five_gram} {generate_text(40, 2)} {five_gram}",
        f"{five_gram} {generate_text(39, 2)} {five_gram}",
        "a a a a a a",
        "x\r\nx\nx\n\n\n\u00a0\n\u00a0",
        "<b>5% & #1 | *$</b> 語𝒵",
        *[generate_text(300_000, seed=3)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_words", "KEPT")
    scored_df = quality.score_documents(docs, ZERO_WEIGHT_MODEL)

    expected = [statistics_by_brute_force(text) for text in texts]
    assert rows(scored_df, "doc_id", "verdict", *quality.VERDICT_COLUMNS) == [
        (doc_id, "mine", *stats, not stats[-1], 0.5)
        for doc_id, stats in enumerate(expected)
    ]
    assert [stats[-1] for stats in expected[3:7]] == [True, False, False, True]


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, data_dir):
    docs, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    model = quality.train(docs, labels_df.where("doc_id % 2 = 0"), max_rows=1000)
    scored_df = quality.score_documents(
        docs.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), model
    )
    by_label = scored_df.where("NOT base_failed").groupBy("quality")
    low_quality, high_quality = rows(
        by_label.agg(F.avg(F.col("kept").cast("int")), F.avg("probability"))
    )
    assert low_quality[1] < 0.1 and low_quality[2] < 0.2
    assert high_quality[1] > 0.99 and high_quality[2] > 0.97


def test_calibrated_probabilities_reflect_label_noise():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, 8000)
    noisy_labels = rng.random(8000) < np.where(features, 0.9, 0.3)
    sample = SparseRows(Ragged(features, np.arange(8001)), np.ones(8000))
    weights, bias = fit_calibrated([sample], noisy_labels, 2, penalty=1.0)
    assert sigmoid(weights + bias) == pytest.approx([0.3, 0.9], abs=0.04)


def test_training_handles_dirty_labels_and_is_deterministic(spark):
    texts = [
        *(generate_text(60, n) for n in range(20)),
        *(make_spam_text(generate_text(60, n)) for n in range(20)),
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "quality", "kept")
    label_rows = [(n, int(n < 20)) for n in range(41)] + [
        (None, 1),
        (0, None),
        (39, 1),
        (999, 0),
    ]
    model = quality.train(docs.union(docs), labels(spark, label_rows))
    retrained_model = quality.train(
        docs.coalesce(1), labels(spark, reversed(label_rows))
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    unseen_df = documents(
        spark,
        [generate_text(80, 50), make_spam_text(generate_text(80, 51))],
        kept=["mine", "mine"],
    )
    filtered_df = quality.filter_by_quality(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns
    assert rows(filtered_df, "doc_id", "kept") == [(0, "mine")]


def test_only_base_rules_apply_without_labels(spark):
    docs = documents(
        spark, [generate_text(20), make_spam_text(generate_text(20)), "too short"]
    )
    model = quality.train(docs, labels(spark, []))
    assert values(quality.filter_by_quality(docs, model), "doc_id") == [0, 1]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        quality.score_documents(
            docs, quality.train(docs, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_scoring_is_one_pass_without_a_shuffle(spark, data_dir):
    docs = read_table(spark, data_dir / "sf0.001", "documents")
    plan = get_physical_plan(quality.filter_by_quality(docs, ZERO_WEIGHT_MODEL))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
