"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

Based on Lee et al., "Deduplicating training data makes language models better". Builds one suffix
array per :mod:`pitledger.llm.excerpts` shard instead of one for the corpus. Equal substrings are
adjacent in their shard's array, so the longest common prefix (LCP) array reveals every repeat.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents, excerpts, tasks
from pitledger.llm.ragged import Ragged, span_mask
from pitledger.llm.suffix_array import build_suffix_array
from pitledger.llm.words import is_continuation
from pitledger.storage.scratch import releasing_steps

MIN_BYTES = 200

# Suffix sorting uses about 100 bytes of memory per byte of a shard.
SHARD_BYTES = 1 << 19


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges of ``text`` covered by repeats.

    A substring of ``min_bytes`` bytes is a repeat if it also occurs at any other position in any
    text, including overlapping positions. Every occurrence is marked, including the first. Spans
    are sorted, zero-based, half-open ``[start, end)`` ranges.

    Each input row is one document and produces one output row, even if its ``doc_id`` is null or
    duplicated, so duplicate rows match each other. Null, empty and short texts have no spans, and
    long texts are not truncated. Other columns pass through; an existing ``spans`` is replaced.
    """
    with tasks.dropping_shuffle_files(docs.sparkSession):
        return excerpts.with_spans(docs, _find_spans(docs, min_bytes, shard_bytes))


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Run :func:`find_repeated_spans` and remove the spans from ``text``, preserving nulls.

    Characters partially covered by a span are removed entirely, so the text stays valid UTF-8.
    """
    deduped = remove_spans("text", "spans", whole_characters=True).cast("string")
    return find_repeated_spans(docs, min_bytes).withColumn(
        "text", F.when(F.isnotnull("text"), deduped)
    )


def remove_spans(text: str, spans: str, whole_characters: bool = False) -> Column:
    """Return the ``text`` column as binary, with the byte ranges in ``spans`` removed."""
    kernel = partial(_remove_spans_kernel, whole_characters=whole_characters)
    return tasks.apply_text_kernel(kernel, "binary", documents.utf8(text), F.col(spans))


@releasing_steps
def _find_spans(docs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    config = excerpts.WindowConfig(
        lambda texts: texts, np.uint8, min_bytes, -(-min_bytes // 5)
    )
    shards = excerpts.shard_excerpts(docs, config, shard_bytes)
    return excerpts.merge_spans(
        shards.search(partial(_find_repeat_starts, length=min_bytes))
    )


def _find_repeat_starts(strings: Ragged, copies: np.ndarray, length: int) -> np.ndarray:
    """Group suffixes by ``length``-byte prefix and return the offsets where a prefix repeats."""
    suffix_array, lcp = build_suffix_array(strings)
    occurrences = np.repeat(copies, strings.lengths) * (strings.room() >= length)
    group_ids = np.cumsum(lcp < length)
    return np.sort(
        suffix_array[(np.bincount(group_ids, occurrences[suffix_array]) > 1)[group_ids]]
    )


def _remove_spans_kernel(
    text: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    texts = Ragged.from_binary(text)
    starts, ends = excerpts.span_bounds(spans, texts)
    if whole_characters:
        is_mid_char = np.r_[is_continuation(texts.values), False]
        is_mid_char[texts.offsets] = False
        while is_mid_char[starts].any() or is_mid_char[ends].any():
            starts = starts - is_mid_char[starts]
            ends = ends + is_mid_char[ends]
    return texts.where(~span_mask(starts, ends, len(texts.values))).to_binary()
