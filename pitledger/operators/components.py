"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions".
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.operators.joins import replace_values
from pitledger.storage.scratch import (
    materialise,
    materialise_with_metrics,
    release,
    releasing_steps,
)

# Number of Arrow batches a task processes at once: a million edges at the default batch size.
BATCHES_PER_CHUNK = 100


@releasing_steps
def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given a two-column undirected edge list.

    A component is labelled with an arbitrary member node. Each iteration maps every node to the
    lowest-hashed node that any task can connect it to, and merges nodes with the same label.
    In the worst case that is its lowest-hashed neighbour, which still removes a constant
    fraction of the nodes in expectation. The iteration count is therefore logarithmic in the
    graph's size regardless of its diameter, and each iteration processes a smaller graph.
    """
    links = materialise(links.toDF("one", "other"))
    mappings = []
    has_edges = True
    while has_edges:
        mapping = materialise(_propose_merges(links, seed=len(mappings)))
        mappings.append(mapping)
        contracted, metrics = materialise_with_metrics(
            _contract_edges(links, mapping), F.count("*").alias("links")
        )
        release(links)
        links = contracted
        has_edges = metrics["links"] > 0

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = replace_values(mapping, "component", components)
    return components


def _propose_merges(links: DataFrame, seed: int) -> DataFrame:
    def propagate_min_labels(
        src: np.ndarray, dst: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        labels = np.arange(num_nodes)
        while (src != dst).any():
            np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
            while (labels[labels] != labels).any():
                labels = labels[labels]
            src, dst = labels[src], labels[dst]
        return labels

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            src, dst, *hashes = pa.concat_batches(chunk).columns
            hash_order = np.argsort(np.concatenate(hashes))
            endpoints = (
                pa.concat_arrays([src, dst]).take(hash_order).dictionary_encode()
            )
            node_ids = np.empty_like(hash_order)
            node_ids[hash_order] = endpoints.indices
            nodes = endpoints.dictionary
            labels = propagate_min_labels(*np.split(node_ids, 2), len(nodes))
            yield pa.record_batch({"node": nodes, "component": nodes.take(labels)})

    hashed = links.select(
        "*", *(F.xxhash64(F.lit(seed), endpoint) for endpoint in links.columns)
    )
    proposals = hashed.mapInArrow(
        find_local_components, links.toDF("node", "component").schema
    )
    min_by_hash = F.min(F.struct(F.xxhash64(F.lit(seed), "component"), "component"))
    return proposals.groupBy("node").agg(min_by_hash["component"].alias("component"))


def _contract_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        replace_values(replace_values(links, "one", mapping), "other", mapping)
        .where(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )
