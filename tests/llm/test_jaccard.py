from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitledger.llm import jaccard, shingles
from pitledger.llm.shingles import Similarity, compare_tiles
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    to_ragged_array,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, rows


def get_shingles(text: str | None, width: int) -> frozenset:
    words = tuple(word.lower() for word in words_of(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(words[start : start + width] for start in starts)


def similar_pairs_by_brute_force(
    sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    pairs = (
        (left, right, len(sets[left] & sets[right]), len(sets[left]) + len(sets[right]))
        for left, right in combinations(sorted(sets), 2)
    )
    return [
        (left, right, overlap / (total_size - overlap))
        for left, right, overlap, total_size in pairs
        if overlap and 100 * overlap >= threshold_pct * (total_size - overlap)
    ]


def clusters_by_brute_force(
    texts: dict[int, str | None], similarity: Similarity
) -> list[tuple]:
    sets = {
        doc_id: get_shingles(text, similarity.words) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in sets}
    for left, right, _ in similar_pairs_by_brute_force(sets, similarity.percent):
        min_id, max_id = sorted((labels[left], labels[right]))
        labels = {
            doc_id: min_id if label == max_id else label
            for doc_id, label in labels.items()
        }
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sorted(sets)]


def make_edge_case_texts() -> list[str | None]:
    article = generate_text(200, seed=1)
    long_text = generate_text(20_000, seed=2)
    words = generate_text(300, seed=3).split()
    return [
        *(None, "", " ", None),
        *("One", "one", "one two", "ONE\ttwo", "é", "É"),
        *("la " * 3, "la " * 50),
        *(replace_random_words(article, seed % 7, seed) for seed in range(14)),
        *(" ".join(words[start : start + 200]) for start in range(0, 100, 9)),
        *(" ".join(words[-count:]) for count in (9, 11, 12, 14)),
        *(f"{generate_text(20, seed)} {article}" for seed in range(20, 25)),
        *(
            long_text,
            replace_random_words(long_text, 100, seed=30),
            long_text[: len(long_text) // 2] + generate_text(10_000, seed=4),
        ),
    ]


SETS = st.lists(
    st.sets(st.integers(-12, 12).map(lambda n: n * 32), min_size=1), min_size=1
)


@settings(deadline=None)
@given(SETS, SETS, st.sampled_from([30, 80, 100]))
def test_bitmap_filter_keeps_all_similar_pairs_despite_bit_collisions(
    left, right, threshold_pct
):
    tiles = [
        to_ragged_array(list(map(sorted, sets)), np.int64) for sets in (left, right)
    ]
    expected = {
        (left_index, right_index, len(left_set & right_set))
        for left_index, left_set in enumerate(left)
        for right_index, right_set in enumerate(right)
        if 100 * len(left_set & right_set) >= threshold_pct * len(left_set | right_set)
    }
    assert (
        set(compare_tiles(*tiles, Similarity(1, threshold_pct), spanning=False))
        == expected
    )


def test_bitmap_filter_skips_intersection_for_dissimilar_sets():
    article = generate_text(300)
    texts = [replace_random_words(article, 10, seed).encode() for seed in range(40)]
    with patch.object(shingles, "_overlap", side_effect=AssertionError("intersected")):
        tile = shingles.shingle_sets(to_ragged_array(texts), 5)
        assert not list(compare_tiles(tile, None, Similarity(), spanning=False))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)], ids=str)
def test_clusters_match_brute_force(spark, similarity):
    texts = make_edge_case_texts()
    clusters_df = jaccard.classes(
        with_conflicting_columns(documents(spark, texts)), similarity
    )
    expected = clusters_by_brute_force(dict(enumerate(texts)), similarity)
    assert rows(clusters_df, "doc_id", "n_shingles", "component_id") == expected


def test_clusters_near_duplicates_across_tiles_without_merging_outliers(spark):
    article = generate_text(150)
    texts = [
        replace_random_words(article, (1, 1, 1, 2, 3)[seed % 5], seed)
        for seed in range(200)
    ]
    expected = clusters_by_brute_force(dict(enumerate(texts)), jaccard.NEAR_DUPLICATE)
    clusters_df = jaccard.classes(documents(spark, texts), tile_sets=8)
    assert rows(clusters_df, "doc_id", "n_shingles", "component_id") == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts, first_doc_ids = make_edge_case_texts(), {}
    for doc_id, text in enumerate(texts):
        first_doc_ids.setdefault(get_shingles(text, 5), doc_id)
    expected = similar_pairs_by_brute_force(
        {doc_id: shingle_set for shingle_set, doc_id in first_doc_ids.items()}, 80
    )
    assert_same_rows(
        rows(jaccard.similar_pairs(documents(spark, texts), tile_sets=3)), expected
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(100, seed) for seed in range(3))
    data = [
        (None, first),
        (7, replace_random_words(first, 1, seed=1)),
        (5, first),
        (5, first),
        (5, second),
        (None, third),
        (8, None),
        (9, None),
    ]
    ids, texts = zip(*data)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = jaccard.deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(rows(deduplicated_df, "doc_id", "text"), data[3:])


def test_empty_input_returns_no_rows(spark):
    assert jaccard.classes(documents(spark, [])).collect() == []
