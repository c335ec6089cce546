"""Exact Jaccard similarity join of documents on word shingles, using size-banded tiles.

1. Deduplicate identical shingle sets. Prune sets with too many unique shingles to reach the
   threshold, which a sample of their shingles usually proves. This eliminates most sets.
2. Sort each remaining set's shingles by ascending frequency. Matching sets share one of their
   first few shingles, the *prefix*, and fall in the same or adjacent size bands.
3. Assign each set to one group by its band and a prefix shingle, and split groups into tiles of
   bounded size. Tiles are compared only if their groups share a prefix shingle.
4. For each tile pair, use bitmap signatures to get an upper bound on every overlap, then
   intersect the remaining candidate pairs as sorted arrays.

No step drops a match; shingles are compared by 64-bit hash. Null and empty texts match nothing,
and long texts are not truncated. Every row is a document, even if its ``doc_id`` is null or
duplicated. Columns other than ``doc_id`` and ``text`` are ignored, regardless of their names.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents, tasks
from pitledger.llm.ragged import Ragged
from pitledger.llm.shingles import Similarity, compare_tiles, shingle_sets
from pitledger.llm.words import mix64
from pitledger.operators.components import connected_components
from pitledger.operators.joins import lookup_join
from pitledger.storage.scratch import (
    materialise,
    materialise_with_metrics,
    release,
    releasing_steps,
)

NEAR_DUPLICATE = Similarity(words=5, percent=80)

# Approximate number of small sets per tile. Large sets weigh more, capping a tile at about 4 MB.
TILE_SETS = 512
_SHINGLES_PER_SET = 1024

# Groups with more tiles are clustered first, to avoid all-pairs comparison of near-duplicates.
_SKEW_THRESHOLD_TILES = 3

# Extra fraction of shingles sampled in step 1, above the fraction a matching set may have unique.
_SAMPLE_MARGIN = 0.1

_SET_KEY = ("set_high", "set_low")
_SET_SCHEMA = "set_high bigint, set_low bigint, size bigint, shingles array<bigint>"


def classes(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE, tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, and component and representative ids.

    ``component_id`` is the smallest id in its connected component, and ``representative_id`` the
    smallest with an identical shingle set. Both consider the document's own id, and are null only
    if all candidate ids are null.
    """
    with tasks.dropping_shuffle_files(docs.sparkSession):
        clustered = _cluster_documents(docs, similarity, tile_sets)
    return clustered.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("head.doc_id").alias("component_id"),
        F.col("first.doc_id").alias("representative_id"),
    )


def deduplicate_documents(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Keep one row per cluster, with all its columns, choosing the smallest id (nulls last)."""
    with tasks.dropping_shuffle_files(docs.sparkSession):
        canonical_keys = _cluster_documents(docs, similarity, TILE_SETS).select(
            "head.*"
        )
    canonical_rows = documents.to_keyed_rows(docs).join(
        canonical_keys.distinct(), list(documents.KEY_COLUMNS), "left_semi"
    )
    return canonical_rows.dropDuplicates(list(documents.KEY_COLUMNS)).select("row.*")


@releasing_steps
def similar_pairs(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE, tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return all matching representative pairs: ``doc_id``, a larger ``other_id``, ``jaccard``."""
    _, representatives, sets = _find_candidate_sets(docs, similarity)
    edges = _compare_neighbours(
        _build_prefixes(sets, similarity), sets, similarity, tile_sets, False
    )
    node_docs = sets.join(representatives.drop("size"), list(_SET_KEY)).select(
        "node", "first.doc_id", "size"
    )
    for side in ("one", "other"):
        edges = lookup_join(
            edges, node_docs.toDF(side, f"{side}_id", f"{side}_size"), [side]
        )
    ids = F.array_sort(F.array("one_id", "other_id"))
    union_size = F.col("one_size") + F.col("other_size") - F.col("overlap")
    jaccard = F.col("overlap") / union_size
    return edges.select(
        ids[0].alias("doc_id"), ids[1].alias("other_id"), jaccard.alias("jaccard")
    )


@releasing_steps
def _cluster_documents(
    docs: DataFrame, similarity: Similarity, tile_sets: int
) -> DataFrame:
    doc_sets, representatives, sets = _find_candidate_sets(docs, similarity)
    prefixes, edges = _cluster_skewed_groups(
        _build_prefixes(sets, similarity), sets, similarity, tile_sets
    )
    edges = edges.union(
        _compare_neighbours(prefixes, sets, similarity, tile_sets, True)
    )
    components = connected_components(edges.select("one", "other"))

    matched = (
        sets.select("node", *_SET_KEY)
        .join(components, "node")
        .join(representatives, list(_SET_KEY))
    )
    canonical_docs = matched.groupBy("component").agg(F.min("first").alias("head"))
    canonical_by_set = lookup_join(matched, canonical_docs, ["component"]).select(
        *_SET_KEY, "head"
    )
    set_lookup = representatives.drop("size").join(
        canonical_by_set, list(_SET_KEY), "left"
    )
    return lookup_join(doc_sets, set_lookup, _SET_KEY, "left").select(
        "doc_id",
        "size",
        F.coalesce("head", "first", _document_sort_key()).alias("head"),
        F.coalesce("first", _document_sort_key()).alias("first"),
    )


def _document_sort_key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", *documents.KEY_COLUMNS
    )


def _min_overlap(similarity: Similarity) -> Column:
    return F.expr(f"(size * {similarity.percent} + 99) div 100")


def _find_candidate_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, ...]:
    """Step 1: return each document's set, each set's representative, and the candidate sets."""
    texts = tasks.repartition_if_small(docs).select(
        "doc_id", *documents.key(), documents.utf8("text").alias("text")
    )
    sample_fraction = 1 - similarity.percent / 100 + _SAMPLE_MARGIN
    sampled = materialise(_shingle_texts(texts, similarity, sample_fraction))
    doc_sets = materialise(sampled.drop("shingles"))
    unique_counts = (
        sampled.select(*_SET_KEY, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in _SET_KEY),
            F.max("set_high").alias("last_high"),
        )
        .where(F.col("set_high") == F.col("last_high"))
        .groupBy(*_SET_KEY)
        .agg(F.count("*").alias("own"))
    )
    representatives = (
        doc_sets.where("size > 0")
        .groupBy(*_SET_KEY, "size")
        .agg(F.min(_document_sort_key()).alias("first"))
    )
    representatives = materialise(
        representatives.join(unique_counts, list(_SET_KEY), "left")
    )
    release(sampled)

    candidates = representatives.where(
        F.col("size") - F.zeroifnull("own") >= _min_overlap(similarity)
    )
    candidate_texts = texts.join(
        candidates.select("first.*"), list(documents.KEY_COLUMNS), "left_semi"
    )
    sets = _shingle_texts(
        candidate_texts.dropDuplicates(list(documents.KEY_COLUMNS)).select("text"),
        similarity,
        1,
    )
    return (
        doc_sets,
        representatives,
        materialise(sets.withColumn("node", F.monotonically_increasing_id())),
    )


def _shingle_texts(
    texts: DataFrame, similarity: Similarity, sample_fraction: float
) -> DataFrame:
    """Replace ``text`` with its shingle set's 128-bit digest, size and sampled hashes.

    Only hashes in the lowest ``sample_fraction`` of the hash range are kept.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in tasks.split_batch(batch, "text"):
            sets = shingle_sets(Ragged.from_binary(chunk["text"]), similarity.words)
            set_columns = {
                "set_high": sets.sums(sets.values),
                "set_low": sets.sums(mix64(sets.values).view(np.int64)),
                "size": sets.lengths,
                "shingles": sets.where(sets.values <= max_hash).to_list(),
            }
            yield pa.record_batch(
                {name: chunk[name] for name, _ in passthrough_fields} | set_columns
            )

    passthrough_fields = texts.drop("text").dtypes
    return tasks.map_batches(
        texts,
        shingle_batch,
        ", ".join([*map(" ".join, passthrough_fields), _SET_SCHEMA]),
    )


def _build_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Step 2: compute each set's shared prefix shingles, size ``band`` and ``home`` shingle.

    ``home`` is the first of the prefix's most frequent shingles, so near-duplicates share it.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    )
    prefix_length = (F.size("shared") - _min_overlap(similarity) + 1).cast("int")
    max_frequency = F.element_at("prefix", -1)["sets"]
    # Slightly wider than the maximum size ratio of a match, so rounding can't put it two bands apart.
    band_width = math.log(100 / similarity.percent) + 0.01
    return materialise(
        lookup_join(postings, frequencies, ["shingle"])
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
        .where(prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length))
        .select(
            "node",
            (1 + F.col("size") / _SHINGLES_PER_SET)
            .cast("decimal(18, 3)")
            .alias("weight"),
            F.floor(F.ln("size") / band_width).alias("band"),
            F.filter("prefix", lambda entry: 2 * entry["sets"] > max_frequency)[0][
                "shingle"
            ].alias("home"),
            F.lit(None).cast("bigint").alias("component"),
            F.col("prefix.shingle").alias("prefix"),
        )
    )


def _assign_tiles(prefixes: DataFrame, tile_sets: int) -> DataFrame:
    """Step 3: add each set's ``group``, the group's number of ``tiles``, and the set's ``tile``."""
    grouped = prefixes.withColumn(
        "group", F.xxhash64("band", F.coalesce("component", "home"))
    )
    group_sizes = grouped.groupBy("group").agg(
        F.ceil(F.sum("weight") / tile_sets).cast("int").alias("tiles"),
        F.count("*").alias("sets"),
    )
    return lookup_join(grouped, group_sizes, ["group"]).withColumn(
        "tile", F.pmod(F.hash("node"), "tiles")
    )


def _cluster_skewed_groups(
    prefixes: DataFrame, sets: DataFrame, similarity: Similarity, tile_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Find large connected components in skewed groups by comparing each tile with the next.

    Their sets are assigned a ``component``, which keeps the cost linear even if a third of the
    corpus consists of near-duplicates.
    """
    skewed, metrics = materialise_with_metrics(
        _assign_tiles(prefixes.drop("prefix"), tile_sets).where(
            F.col("tiles") > _SKEW_THRESHOLD_TILES
        ),
        F.count("*").alias("sets"),
    )
    tiles = skewed.select("group", "tile", "tiles").distinct()
    current_and_next = F.explode(F.array("tile", (F.col("tile") + 1) % F.col("tiles")))
    pairs = tiles.select("group", "tile", "group", current_and_next)
    edges = _compare_tile_pairs(pairs, skewed, sets, similarity, True)
    if not metrics["sets"]:
        return prefixes, edges.limit(0)

    edges = materialise(edges)
    components = connected_components(edges.select("one", "other"))
    by_component = components.join(skewed.select("node", "weight"), "node").groupBy(
        "component"
    )
    large_components = by_component.agg(F.sum("weight").alias("weight")).where(
        F.col("weight") > tile_sets
    )
    assignments = lookup_join(components, large_components, ["component"], "left_semi")
    return prefixes.drop("component").join(assignments, "node", "left"), edges


def _compare_neighbours(
    prefixes: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    tile_sets: int,
    spanning: bool,
) -> DataFrame:
    """Compare each group with itself and with same- or next-band groups sharing a prefix shingle."""
    tiled = materialise(_assign_tiles(prefixes, tile_sets))
    group = F.struct("group", "tiles", "band", "component")
    index = tiled.select(
        group.alias("one"), F.explode("prefix").alias("shingle")
    ).distinct()
    probes = index.withColumn(
        "band", F.explode(F.sequence("one.band", F.col("one.band") + 1))
    )
    cross_group_pairs = (
        probes.join(
            index.selectExpr("one AS other", "shingle", "one.band"), ["shingle", "band"]
        )
        .where("one.band < other.band OR one.group < other.group")
        .where("(one.component = other.component) IS NOT TRUE")
    )
    self_pairs = tiled.where("sets > 1 AND component IS NULL").select(group, group)
    pairs = (
        cross_group_pairs.select("one", "other")
        .union(self_pairs)
        .distinct()
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("one.tiles") - 1)))
        .withColumn("lowest", F.expr("if(one.group = other.group, tile, 0)"))
        .withColumn(
            "other_tile", F.explode(F.sequence("lowest", F.col("other.tiles") - 1))
        )
        .select("one.group", "tile", "other.group", "other_tile")
    )
    return _compare_tile_pairs(pairs, tiled, sets, similarity, spanning)


def _compare_tile_pairs(
    pairs: DataFrame,
    tiled: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    spanning: bool,
) -> DataFrame:
    """Step 4: find matches in ``pairs`` of tiles, each identified by group and tile number."""
    left_tiles = (
        sets.join(tiled.select("node", "group", "tile"), "node")
        .groupBy("group", "tile")
        .agg(F.collect_list(F.struct("node", "shingles")).alias("left"))
    )
    right_tiles = left_tiles.toDF("other_group", "other_tile", "right")
    pairs = pairs.toDF("group", "tile", "other_group", "other_tile")
    joined = lookup_join(
        lookup_join(pairs, left_tiles, ["group", "tile"]),
        right_tiles,
        right_tiles.columns[:2],
    )
    is_cross_tile = (F.col("group") != F.col("other_group")) | (
        F.col("tile") != F.col("other_tile")
    )
    return tasks.map_batches(
        joined.select("left", F.when(is_cross_tile, F.col("right")).alias("right")),
        partial(_find_edges, similarity=similarity, spanning=spanning),
        "one bigint, other bigint, overlap bigint",
    )


def _find_edges(
    batch: pa.RecordBatch, similarity: Similarity, spanning: bool
) -> Iterator[pa.RecordBatch]:
    def unpack_tile(tile: pa.ListScalar) -> tuple[np.ndarray, Ragged]:
        nodes, shingles = tile.values.flatten()
        return nodes.to_numpy(), Ragged.from_list(shingles)

    for left, right in zip(batch["left"], batch["right"]):
        left_nodes, left_sets = unpack_tile(left)
        right_nodes, right_sets = (
            unpack_tile(right) if right.is_valid else (left_nodes, None)
        )
        if matches := list(compare_tiles(left_sets, right_sets, similarity, spanning)):
            left_rows, right_rows, overlaps = np.array(matches).T
            edges = {
                "one": left_nodes[left_rows],
                "other": right_nodes[right_rows],
                "overlap": overlaps,
            }
            yield pa.record_batch(edges)
