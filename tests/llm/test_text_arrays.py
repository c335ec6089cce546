"""Tests for the array helpers shared by all kernels."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitledger.llm import documents, tasks, words
from pitledger.llm.ragged import Ragged, span_mask
from tests.llm import corpus
from tests.llm.corpus import to_ragged_array, words_of
from tests.support.compare import rows

TEXTS = st.lists(st.text("ab \t\n\x0b\x1c\0é語\u00a0", max_size=40), max_size=6)


def assert_hashes_consistent_and_collision_free(hashes: Ragged, items: list) -> None:
    assert hashes.lengths.tolist() == list(map(len, items))
    flat = [item for row in items for item in row]
    assert (
        len(set(flat)) == len(set(hashes.values)) == len(set(zip(flat, hashes.values)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_word_and_ngram_hashes_are_consistent_and_collision_free(texts, ngram_size):
    hashes = words.hash_words(to_ragged_array([text.encode() for text in texts]))
    word_lists = list(map(words_of, texts))
    assert_hashes_consistent_and_collision_free(hashes, word_lists)
    ngrams = [
        [row[start : start + ngram_size] for start in range(len(row) - ngram_size + 1)]
        for row in word_lists
    ]
    assert_hashes_consistent_and_collision_free(
        words.hash_ngrams(hashes, ngram_size), ngrams
    )


@settings(deadline=None)
@given(TEXTS)
def test_characters_are_code_points(texts):
    assert_hashes_consistent_and_collision_free(
        words.characters(to_ragged_array([text.encode() for text in texts])), texts
    )


def test_sliced_arrow_column_round_trips():
    column = pa.array([b"skipped", b"", b"ab", b"c"]).slice(1)
    assert Ragged.from_binary(column).to_binary() == column


def test_span_mask_handles_overlapping_adjacent_and_empty_spans():
    mask = span_mask(np.array([1, 2, 4, 6]), np.array([3, 4, 5, 6]), 7)
    assert np.flatnonzero(mask).tolist() == [1, 2, 3, 4]


def test_split_batch_keeps_every_row_intact():
    texts = [
        b"",
        b"x" * 3 * tasks.CHUNK_BYTES,
        b"a",
        b"",
        b"y" * tasks.CHUNK_BYTES,
        b"b",
    ]
    chunks = list(tasks.split_batch(pa.record_batch({"text": texts}), "text"))
    assert len(chunks) == 3
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_built_in_functions_count_words_and_truncate_text(spark):
    docs = corpus.documents(spark, [None, " \n", " a\u00a0b\t\tc \x0bd "])
    first_two_words = documents.first_words("text", F.lit(2))
    result_df = docs.select("doc_id", documents.word_count("text"), first_two_words)
    assert rows(result_df) == [(0, 0, None), (1, 0, " \n"), (2, 3, " a\u00a0b\t\tc")]


def test_dropping_shuffle_files_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with tasks.dropping_shuffle_files(spark), tasks.dropping_shuffle_files(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf
