import os
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitledger.llm import excerpts, suffix_dedup
from pitledger.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    to_ragged_array,
    repeated_spans_by_brute_force,
    with_conflicting_columns,
)
from tests.support.compare import rows


def assert_spans_are_exact(docs, length, **options):
    actual = suffix_dedup.find_repeated_spans(docs, length, **options).collect()
    expected = repeated_spans_by_brute_force(
        [(row.text or "").encode() for row in actual], length
    )
    assert len(actual) == docs.count()
    assert [row.spans for row in actual] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"b" * 9, b"ab" * 6, b"\xff"])),
        max_size=5,
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    strings = list(map(b"".join, parts))
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    suffix_array, lcp = build_suffix_array(to_ragged_array(strings))

    assert sorted(suffix_array) == list(range(len(suffixes)))
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    adjacent_pairs = pairwise([b"", *sorted(suffixes)])
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


def test_spans_match_brute_force_on_edge_cases(spark):
    passage = generate_text(60, seed=1)
    article = generate_text(400, seed=2)
    at_threshold = generate_text(99, seed=3).encode("ascii", "ignore").decode()[:200]
    below_threshold = "-" + "q" * 198
    texts = [
        None,
        "",
        "short",
        "short",
        article,
        replace_random_words(article, 5, seed=4),
        f"{generate_text(30, 5)} {passage}",
        f"{passage}\n{generate_text(30, 6)} {passage}!",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "z" * 200,
        "y" * 201,
        "ab\0" * 500,
        f"{generate_text(20_000, 7)} {passage} {generate_text(5000, 8)}",
    ]
    assert_spans_are_exact(documents(spark, texts), 200)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["0123", "4567", "01234567", "x", "ab", "abababa"])
    assert_spans_are_exact(docs.orderBy("doc_id").coalesce(1), 5)


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    texts = [generate_text(50, seed) for seed in (1, 1, 2, 3, 4, 4, 5)]
    assert_spans_are_exact(
        documents(spark, texts, ids=[1, 1, 1, None, None, 2, 2]), 200
    )


def test_heavily_duplicated_passage_is_split_across_shards(spark):
    passage = generate_text(12, seed=1)
    docs = documents(
        spark,
        [
            f"{generate_text(9, n)} {passage} {generate_text(9, n + 999)}"
            for n in range(2, 400)
        ],
    )
    assert_spans_are_exact(docs, 50, shard_bytes=4000)

    shards_df = excerpts.shard_excerpts(
        docs, excerpts.WindowConfig(lambda texts: texts, np.uint8, 50, 10), 4000
    )
    anchor_sizes_df = (
        shards_df.distinct()
        .groupBy("anchor")
        .agg(F.sum(F.length("excerpt")).alias("bytes"))
    )
    assert anchor_sizes_df.agg(F.max("bytes")).first()[0] <= 4000


def test_removal_preserves_other_columns_nulls_and_utf8_boundaries(spark):
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    docs = with_conflicting_columns(
        documents(spark, ["1same-é1", "2same-è2", None]), "spans"
    )
    deduplicated_df = suffix_dedup.remove_repeated_spans(docs, 5)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text", "start") == [
        (0, "11", "mine"),
        (1, "22", "mine"),
        (2, None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_repeated_spans(documents(spark, [])).collect() == []
