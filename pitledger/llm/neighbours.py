"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each row is assigned to a cell, and cells are packed into shards of bounded size; a large cell
spans several shards. A query probes cells from nearest to farthest until it has enough
candidates. Query blocks are then joined to the shards they probe, where the candidates are
reranked using their original vectors.

Inputs have ``vec_id`` and ``embedding`` columns; others are ignored. Rows with a null id, and
vectors that are null, zero, or contain a null or non-finite component, are dropped. Shorter
vectors are zero-padded. Duplicate rows are indexed separately, but deduplicated as queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.llm import tasks
from pitledger.llm.quantiser import Quantiser
from pitledger.llm.ragged import Ragged, concat_ranges
from pitledger.operators.joins import lookup_join
from pitledger.storage.scratch import materialise, materialise_with_metrics, release

NEIGHBOURS = 20
TARGET_RECALL = 0.96

SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 256

CELL_ROWS = 16
MAX_CENTROIDS = 256

# The score matrix for one query block and one shard takes about 16 MB.
SHARD_ROWS = 8192
BLOCK_QUERIES = 256


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks, cell sizes, materialised shards, and the fraction of entries a search scans.

    ``repeated_ids`` holds the number of extra entries (``repeats``) for each duplicated ``vec_id``.
    """

    quantiser: Quantiser
    cell_sizes: np.ndarray
    shards: DataFrame
    repeated_ids: DataFrame
    shard_rows: int
    visited_share: float


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    shard_rows: int = SHARD_ROWS,
    max_centroids: int = MAX_CENTROIDS,
) -> MultiIndex:
    """Index all rows, training the codebooks on a hash-based sample of at most ``sample_rows``.

    A brute-force search on the sample calibrates how much to scan to reach ``target_recall`` at
    ``k``. Clustered vectors need few cells; unstructured vectors need many. The cell sizes, at
    most ``max_centroids`` squared values, are collected to the driver and broadcast.
    """
    valid_vectors, metrics = materialise_with_metrics(
        _filter_valid_vectors(vectors),
        F.count("*").alias("rows"),
        F.max(F.size("embedding")).alias("dimension"),
    )
    sample_table = (
        valid_vectors.orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(sample_rows)
        .toArrow()
    )
    sample = _to_matrix(sample_table["embedding"], max(metrics["dimension"] or 0, 2))
    sample = sample if len(sample) else np.ones((1, 2))
    n_centroids = min(math.isqrt(metrics["rows"] // CELL_ROWS) + 1, max_centroids)
    quantiser = Quantiser.fit(sample, n_centroids)

    def assign_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cells = quantiser.cells(_to_matrix(batch["embedding"], quantiser.dimension))
        yield batch.append_column("cell", cells)

    entries = materialise(
        tasks.map_batches(
            valid_vectors, assign_cells, f"{valid_vectors.schema.toDDL()}, cell bigint"
        )
    )
    sizes = np.zeros(quantiser.cell_count, np.int64)
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    shards = materialise(_assign_shards(entries, sizes, shard_rows))
    duplicate_counts = entries.groupBy("vec_id").agg(
        (F.count("*") - 1).alias("repeats")
    )
    repeated_ids = materialise(duplicate_counts.where("repeats > 0"))
    release(valid_vectors, entries)
    scan_fraction = quantiser.share_for_recall(
        sample, CALIBRATION_QUERIES, k, target_recall
    )
    return MultiIndex(quantiser, sizes, shards, repeated_ids, shard_rows, scan_fraction)


def search(index: MultiIndex, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Entries with the query's own id are excluded, and the search is extended to compensate for each.
    Scores are double-precision inner products, with ties broken by the smaller id. The result is
    empty if the index is empty or there are no queries.
    """
    min_candidates = max(math.ceil(index.visited_share * index.cell_sizes.sum()), k + 1)
    probe = partial(
        _probe, index.quantiser, index.cell_sizes, index.shard_rows, min_candidates
    )
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    schema = "shard bigint, ids array<bigint>, vectors binary, visits array<array<int>>"
    queries_with_repeats = unique_queries.join(
        index.repeated_ids, "vec_id", "left"
    ).fillna({"repeats": 0})
    query_blocks = tasks.map_batches(queries_with_repeats, probe, schema)
    candidates = tasks.map_batches(
        lookup_join(query_blocks, index.shards, ["shard"]),
        partial(_rerank, dimension=index.quantiser.dimension, k=k),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def measure_recall(index: MultiIndex, queries: DataFrame, k: int = NEIGHBOURS) -> float:
    """Return the recall at ``k`` of :func:`search`, measured against an exhaustive search."""
    exact = search(replace(index, visited_share=1.0), queries, k)
    approximate = (
        search(index, queries, k)
        .select("query_id", "vec_id", F.lit(1).alias("hit"))
        .distinct()
    )
    hits = exact.join(approximate, ["query_id", "vec_id"], "left")
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_vectors = vectors.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("bigint"), "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a dense matrix, zero-padding or truncating them to ``dimension``.

    Truncation is safe: components beyond the index's dimension would only be multiplied by zero.
    """
    rows = Ragged.from_list(vectors)
    lengths = np.minimum(rows.lengths, dimension)
    matrix = np.zeros((len(rows), dimension))
    mask = np.arange(dimension) < lengths[:, None]
    matrix[mask] = rows.values[concat_ranges(rows.offsets[:-1], lengths)]
    return matrix


def _assign_shards(entries: DataFrame, sizes: np.ndarray, shard_rows: int) -> DataFrame:
    """Shard entries by hashing each to a position in its cell's contiguous range."""
    cell_ranges = {
        "cell": np.arange(len(sizes)),
        "first": np.cumsum(sizes) - sizes,
        "size": sizes,
    }
    cells = F.broadcast(entries.sparkSession.createDataFrame(pa.table(cell_ranges)))
    position = F.col("first") + F.pmod(F.xxhash64("vec_id"), "size")
    return (
        entries.join(cells, "cell")
        .groupBy(F.floor(position / shard_rows).alias("shard"))
        .agg(F.collect_list(F.struct("cell", "vec_id", "embedding")).alias("entries"))
    )


def _probe(
    quantiser: Quantiser,
    sizes: np.ndarray,
    shard_rows: int,
    wanted: int,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block and probed shard, listing the cells each query probes there."""
    cell_ends = np.cumsum(sizes)
    cell_sizes = sizes.tolist()
    first_shard = (cell_ends - sizes) // shard_rows
    shard_count = (cell_ends - 1) // shard_rows - first_shard + 1

    def select_cells(query: np.ndarray, repeats: int) -> np.ndarray:
        selected, remaining = [], wanted + repeats
        for cell in filter(cell_sizes.__getitem__, quantiser.traverse(query)):
            selected.append(cell)
            remaining -= cell_sizes[cell]
            if remaining <= 0:
                break
        return np.array(selected, np.int32)

    for block in tasks.slices(batch, BLOCK_QUERIES):
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["embedding"], quantiser.dimension)
        probes = list(map(select_cells, vectors, block["repeats"].to_pylist()))
        query_rows = np.repeat(
            np.arange(len(block), dtype=np.int16), list(map(len, probes))
        )
        cell_order = np.argsort(cells := np.concatenate(probes))
        cells, query_rows, unique_cells = (
            cells[cell_order],
            query_rows[cell_order],
            np.unique(cells),
        )
        for shard in np.unique(
            concat_ranges(first_shard[unique_cells], shard_count[unique_cells])
        ):
            cell_bounds = cell_ends.searchsorted(
                [shard * shard_rows, (shard + 1) * shard_rows - 1], "right"
            )
            shard_slice = slice(
                *cells.searchsorted(
                    np.array([cell_bounds[0], cell_bounds[1] + 1], cells.dtype)
                )
            )
            shard_query_rows, counts = np.unique(
                query_rows[shard_slice], return_counts=True
            )
            shard_probes = Ragged.of_lengths(
                cells[shard_slice][np.argsort(query_rows[shard_slice])], counts
            ).to_list()
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "ids": [ids[shard_query_rows]],
                    "vectors": [vectors[shard_query_rows].tobytes()],
                    "visits": pa.ListArray.from_arrays(
                        [0, len(shard_probes)], shard_probes
                    ),
                }
            )


def _rerank(batch: pa.RecordBatch, dimension: int, k: int) -> Iterator[pa.RecordBatch]:
    for row in range(len(batch)):
        cells, ids, vectors = batch["entries"][row].values.flatten()
        cell_order = np.argsort(cells.to_numpy())
        cells = cells.to_numpy()[cell_order]
        ids = ids.to_numpy()[cell_order]
        vectors = _to_matrix(vectors, dimension)[cell_order]
        query_ids = batch["ids"][row].values.to_numpy()
        queries = np.frombuffer(batch["vectors"][row].as_py()).reshape(-1, dimension)
        probes = Ragged.from_list(batch["visits"][row].values)

        scores = np.full((len(queries), len(ids)), -np.inf)
        query_rows = probes.owners()
        for cell, indices in _group_indices(probes.values):
            cell_slice = slice(*np.searchsorted(cells, [cell, cell + 1]))
            scores[query_rows[indices], cell_slice] = (
                queries[query_rows[indices]] @ vectors[cell_slice].T
            )
        scores[query_ids[:, None] == ids] = -np.inf

        top_query_rows, top_entry_rows, top_scores = _select_top_k(
            scores, queries, vectors, ids, k
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[top_query_rows],
                "vec_id": ids[top_entry_rows],
                "score": top_scores,
            }
        )


def _select_top_k(
    scores: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Select each query's top ``k`` entries, recomputing their scores in a fixed summation order.

    Matrix multiplication may round identical vectors differently, so they would no longer tie.
    """
    kth = max(len(ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoffs = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_rows, entry_rows = np.nonzero(
        (scores >= cutoffs[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(query_rows))
    for query_axis, entry_axis in zip(queries.T, vectors.T):
        exact_scores += query_axis[query_rows] * entry_axis[entry_rows]
    order = np.lexsort((ids[entry_rows], -exact_scores, query_rows))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_rows, query_rows) < k]
    return query_rows[top_k], entry_rows[top_k], exact_scores[top_k]


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in sorted order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
