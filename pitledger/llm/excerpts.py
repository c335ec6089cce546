"""Partition a corpus into bounded-size shards so that identical windows are co-located.

A window is a fixed number of consecutive symbols (bytes or words). Its *anchor* is the minimum
hash of the shorter n-grams it contains (a minimiser; see Roberts et al., "Reducing storage
requirements for biological sequence comparison"), so identical windows have the same anchor.
Consecutive windows with the same anchor form an *excerpt*, and each window belongs to exactly one.
Excerpts whose anchor occurs only once cannot contain duplicates; the rest are sharded by anchor.

Anchors only co-locate candidates. The index built on each shard detects the actual duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.llm import documents, tasks
from pitledger.llm.ragged import Ragged, concat_ranges
from pitledger.llm.words import doubling_steps, hash_windows
from pitledger.operators.joins import lookup_join
from pitledger.storage.scratch import materialise, materialise_with_metrics, release

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Number of windows hashed per block, sized to fit in the CPU cache.
BLOCK_WINDOWS = 1 << 15

# Number of excerpts extracted per block, regardless of document length.
BLOCK_EXCERPTS = 1 << 12

_OCCURRENCE_SCHEMA = "id_hash bigint, text_hash bigint, start bigint, anchor bigint"


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for windows of ``length`` symbols, anchored by n-grams of ``gram`` symbols.

    ``symbols`` encodes UTF-8 texts as numeric sequences of type ``dtype``.
    """

    symbols: Callable[[Ragged], Ragged]
    dtype: type
    length: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.length:
            raise ValueError(
                "a window needs at least one symbol, and must hold its gram"
            )

    @property
    def grams(self) -> int:
        """The number of n-grams per window, and also the maximum number of windows per excerpt."""
        return self.length - self.gram + 1


@dataclass(frozen=True)
class Shards:
    """Sharded excerpts that may contain duplicates, with one row per occurrence in ``places``."""

    places: DataFrame
    symbols: int
    windows: WindowConfig

    def distinct(self) -> DataFrame:
        """Return each distinct ``excerpt`` with its ``shard`` and occurrence count (``copies``)."""
        return self.places.groupBy("shard", "anchor", "digest", "excerpt").agg(
            F.count("*").alias("copies")
        )

    def search(
        self, find_duplicates: Callable[[Ragged, np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Find duplicate spans in all documents by calling ``find_duplicates`` once per shard.

        The callback receives the shard's distinct excerpts and their occurrence counts. It returns
        the start offsets of duplicate windows within the excerpts' values, in ascending order.
        """
        windows = self.windows

        def search_shard(shard: pa.Table) -> pa.Table:
            excerpts = Ragged.from_binary(shard["excerpt"], windows.dtype)
            starts = find_duplicates(excerpts, shard["copies"].to_numpy())
            rows, span_starts, span_ends = compute_window_spans(
                excerpts, starts, windows.length
            )
            matches = shard.select(["anchor", "digest"]).take(rows)
            return matches.append_column("first", [span_starts]).append_column(
                "end", [span_ends]
            )

        schema = "anchor bigint, digest bigint, first bigint, end bigint"
        matches_df = tasks.map_groups(self.distinct(), "shard", search_shard, schema)
        return lookup_join(self.places, matches_df, ["anchor", "digest"])

    def scan(
        self, find_duplicates: Callable[[Ragged, np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Like :meth:`search`, but without a shuffle. The callback gets excerpts and shard ids."""
        windows = self.windows

        def scan_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            excerpts = Ragged.from_binary(batch["excerpt"], windows.dtype)
            starts = find_duplicates(excerpts, batch["shard"].to_numpy())
            rows, span_starts, span_ends = compute_window_spans(
                excerpts, starts, windows.length
            )
            matches = batch.select([*documents.KEY_COLUMNS, "start", "anchor"]).take(
                rows
            )
            yield matches.append_column("first", span_starts).append_column(
                "end", span_ends
            )

        schema = f"{_OCCURRENCE_SCHEMA}, first bigint, end bigint"
        return tasks.map_batches(self.places, scan_batch, schema)


def shard_excerpts(
    docs_df: DataFrame, windows: WindowConfig, symbols_per_shard: int
) -> Shards:
    """Partition the excerpts of ``docs_df`` into shards of about ``symbols_per_shard`` symbols.

    Duplicate excerpts count once. If an anchor's distinct excerpts still exceed the shard size
    (e.g. at the edges of a passage quoted by a third of the corpus), they are re-split with longer
    n-grams. In the worst case the n-gram covers the whole window, leaving one excerpt per anchor.
    """
    texts_df = tasks.repartition_if_small(docs_df).select(
        *documents.key(), documents.utf8("text").alias("text")
    )
    occurrences_df, total_bytes = _find_shared_excerpts(texts_df, windows)
    bytes_per_symbol = np.dtype(windows.dtype).itemsize
    unskewed_dfs, current_config = [], windows
    while current_config.grams > 1:
        skewed_df, metrics = materialise_with_metrics(
            _find_skewed_anchors(occurrences_df, symbols_per_shard * bytes_per_symbol),
            F.count("*").alias("anchors"),
        )
        if not metrics["anchors"]:
            break
        unskewed_dfs.append(
            lookup_join(occurrences_df, skewed_df, ["anchor"], "left_anti")
        )
        num_grams = isqrt(current_config.grams) if current_config is windows else 1
        current_config = replace(windows, gram=windows.length - num_grams + 1)
        occurrences_df, added_bytes = _resplit_excerpts(
            lookup_join(occurrences_df, skewed_df, ["anchor"], "left_semi"),
            current_config,
        )
        total_bytes += added_bytes

    total_symbols = total_bytes // bytes_per_symbol
    shard_id = F.pmod(
        F.xxhash64("anchor"), F.lit(total_symbols // symbols_per_shard + 1)
    )
    occurrences_df = reduce(DataFrame.unionByName, unskewed_dfs, occurrences_df)
    return Shards(occurrences_df.withColumn("shard", shard_id), total_symbols, windows)


def merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate spans into a ``spans`` array per document."""
    spans_df = matches_df.select(
        *documents.KEY_COLUMNS,
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("end")).alias("end"),
    )
    window_spec = Window.partitionBy(*documents.KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    merged_start = F.max("opening").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans_df.withColumn("opening", new_span_start)
        .withColumn("start", merged_start)
        .groupBy(*documents.KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*documents.KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def with_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Join :func:`merge_spans` output onto ``docs_df``, replacing any existing ``spans`` column."""
    return lookup_join(
        documents.to_keyed_rows(docs_df.drop("spans")),
        spans_df,
        documents.KEY_COLUMNS,
        "left",
    ).select("row.*", F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"))


def covered_length(spans_column: str) -> Column:
    """Return the total number of symbols covered by each row's spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans_column, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def span_bounds(spans: pa.Array, symbols: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Convert each row's spans to start and end offsets into ``symbols.values``."""
    row_offsets = np.repeat(symbols.offsets[:-1], spans.value_lengths().to_numpy())
    starts, ends = spans.flatten().flatten()
    return starts.to_numpy() + row_offsets, ends.to_numpy() + row_offsets


def compute_window_spans(
    excerpts: Ragged, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of rows containing the given windows, and the span covered in each row.

    All windows in an excerpt overlap or are adjacent, so they cover one contiguous span.
    """
    bounds = np.searchsorted(starts, excerpts.offsets)
    rows = np.flatnonzero(np.diff(bounds))
    row_offsets = excerpts.offsets[rows]
    return (
        rows,
        starts[bounds[rows]] - row_offsets,
        starts[bounds[rows + 1] - 1] + length - row_offsets,
    )


def _find_shared_excerpts(
    texts_df: DataFrame, windows: WindowConfig
) -> tuple[DataFrame, int]:
    """Count anchors by shuffling only positions, then extract excerpts for the shared anchors."""
    schema = f"{_OCCURRENCE_SCHEMA}, size bigint, recurs boolean"
    runs_df = materialise(
        tasks.map_batches(texts_df, partial(_find_runs, windows=windows), schema)
    )
    shared_runs_df = materialise(
        _filter_shared_anchors(runs_df)
        .groupBy(*documents.KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "anchor", "size")).alias("runs"))
    )
    release(runs_df)
    sources_df = lookup_join(
        texts_df,
        shared_runs_df.withColumn("runs", F.sort_array("runs")),
        documents.KEY_COLUMNS,
    )
    schema = f"{_OCCURRENCE_SCHEMA}, excerpt binary"
    result = _write_occurrences(
        tasks.map_batches(
            sources_df, partial(_extract_excerpts, windows=windows), schema
        )
    )
    release(shared_runs_df)
    return result


def _resplit_excerpts(
    occurrences_df: DataFrame, windows: WindowConfig
) -> tuple[DataFrame, int]:
    def resplit_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        symbols = Ragged.from_binary(batch["excerpt"], windows.dtype)
        for rows, starts, anchors, sizes, recurs in _iter_anchor_runs(symbols, windows):
            yield _build_occurrence_batch(
                batch,
                rows,
                start=batch["start"].to_numpy()[rows] + starts,
                anchor=anchors,
                excerpt=symbols.slices(
                    symbols.offsets[rows] + starts, sizes
                ).to_binary(),
                recurs=recurs,
            )

    schema = f"{_OCCURRENCE_SCHEMA}, excerpt binary, recurs boolean"
    resplit_df = materialise(tasks.map_batches(occurrences_df, resplit_batch, schema))
    result = _write_occurrences(_filter_shared_anchors(resplit_df))
    release(resplit_df)
    return result


def _filter_shared_anchors(runs_df: DataFrame) -> DataFrame:
    occurrence_count = F.sum(F.col("recurs").cast("int") + 1)
    shared_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(occurrence_count.alias("n"))
        .where("n > 1")
        .select("anchor")
    )
    return lookup_join(
        runs_df.drop("recurs"), shared_anchors_df, ["anchor"], "left_semi"
    )


def _write_occurrences(occurrences_df: DataFrame) -> tuple[DataFrame, int]:
    derived_columns = {"digest": F.xxhash64("excerpt"), "bytes": F.length("excerpt")}
    materialised_df, metrics = materialise_with_metrics(
        occurrences_df.withColumns(derived_columns), F.sum("bytes").alias("all")
    )
    return materialised_df, metrics["all"] or 0


def _find_skewed_anchors(occurrences_df: DataFrame, max_bytes: int) -> DataFrame:
    distinct_df = occurrences_df.select("anchor", "digest", "bytes").distinct()
    sizes_df = distinct_df.groupBy("anchor").agg(F.sum("bytes").alias("bytes"))
    return sizes_df.where(F.col("bytes") > max_bytes).select("anchor")


def _find_runs(
    batch: pa.RecordBatch, windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    for sub_batch in tasks.split_batch(batch, "text"):
        symbols = windows.symbols(Ragged.from_binary(sub_batch["text"]))
        if blocks := list(_iter_anchor_runs(symbols, windows)):
            rows, starts, anchors, sizes, recurs = map(np.concatenate, zip(*blocks))
            yield _build_occurrence_batch(
                sub_batch, rows, start=starts, anchor=anchors, size=sizes, recurs=recurs
            )


def _extract_excerpts(
    batch: pa.RecordBatch, windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    for sub_batch in tasks.split_batch(batch, "text"):
        symbols = windows.symbols(Ragged.from_binary(sub_batch["text"]))
        rows = np.repeat(
            np.arange(len(sub_batch)), sub_batch["runs"].value_lengths().to_numpy()
        )
        starts, anchors, sizes = (
            field.to_numpy() for field in sub_batch["runs"].flatten().flatten()
        )
        runs = _build_occurrence_batch(sub_batch, rows, start=starts, anchor=anchors)
        for block_start in range(0, len(runs), BLOCK_EXCERPTS):
            block = slice(block_start, block_start + BLOCK_EXCERPTS)
            excerpts = symbols.slices(
                symbols.offsets[rows[block]] + starts[block], sizes[block]
            )
            yield runs[block].append_column("excerpt", excerpts.to_binary())


def _build_occurrence_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in documents.KEY_COLUMNS} | columns
    )


def _iter_anchor_runs(
    symbols: Ragged, windows: WindowConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield excerpt row indices, starts, anchors, sizes and anchor recurrence flags per block.

    An anchor that recurs nearby, as in periodic text, may indicate a duplicate within one excerpt.
    """
    offsets, length = symbols.offsets, windows.length
    for block_start in range(0, len(symbols.values) - length + 1, BLOCK_WINDOWS):
        block = symbols.values[block_start : block_start + BLOCK_WINDOWS + length - 1]
        anchors, recurring_anchors = _select_anchors(block, windows)
        block_end = block_start + len(anchors)
        anchor_changes = block_start + np.flatnonzero(
            np.r_[True, anchors[1:] != anchors[:-1]]
        )
        run_starts = np.union1d(
            anchor_changes,
            offsets[slice(*np.searchsorted(offsets, [block_start, block_end]))],
        )
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        run_ends = np.minimum(
            np.r_[run_starts[1:], block_end], offsets[rows + 1] - length + 1
        )

        excerpt_counts = np.maximum(-((run_starts - run_ends) // windows.grams), 0)
        starts = np.repeat(run_starts, excerpt_counts) + windows.grams * concat_ranges(
            np.zeros_like(excerpt_counts), excerpt_counts
        )
        sizes = (
            np.minimum(np.repeat(run_ends, excerpt_counts) - starts, windows.grams)
            + length
            - 1
        )
        rows = np.repeat(rows, excerpt_counts)
        excerpt_anchors = anchors[starts - block_start]
        yield rows, starts - offsets[rows], excerpt_anchors.view(
            np.int64
        ), sizes, np.isin(excerpt_anchors, recurring_anchors)


def _select_anchors(
    block: np.ndarray, windows: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and the anchors selected as a minimiser twice in a row."""
    anchors = gram_hashes = hash_windows(block, windows.gram)
    for step in doubling_steps(windows.grams):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    rolling_max = np.pad(anchors, windows.grams - 1)
    for step in doubling_steps(windows.grams):
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
    minimisers = gram_hashes[gram_hashes == rolling_max]
    return anchors, np.unique(minimisers[1:][minimisers[1:] == minimisers[:-1]])
