import math

import numpy as np
import pyarrow as pa
import pytest

from pitledger.llm import neighbours
from pitledger.llm.quantiser import Quantiser
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import rows


def table(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def recall_by_brute_force(
    results: list[tuple], vectors: dict[int, list[float]], k: int
) -> float:
    """Return recall@k against exact search, and check each query's ranks, scores and ordering."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    hits = []
    for query_id in {row[0] for row in results}:
        query_rows = [row for row in results if row[0] == query_id]
        scores = dict(zip(ids, matrix @ np.array(vectors[query_id], np.float64)))
        del scores[query_id]
        assert [rank for _, rank, _, _ in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_rows] == pytest.approx(
            [scores[row[2]] for row in query_rows], abs=1e-12
        )
        nearest_ids = sorted(scores, key=scores.get)[-k:]
        hits += [row[2] in nearest_ids for row in query_rows]
    return np.mean(hits)


def test_traverse_visits_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(0)
    quantiser = Quantiser.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    cell_distances = np.add.outer(*quantiser.distances(query)).ravel()
    assert list(quantiser.traverse(query)) == np.argsort(cell_distances).tolist()


@pytest.mark.parametrize(("clusters", "most_visited"), [(0, 0.7), (30, 0.25)])
def test_search_has_high_recall_without_a_full_scan(spark, clusters, most_visited):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.7, 1.3, (3000, 1))
    if clusters:
        vectors += (
            4 * rng.normal(size=(clusters, 16))[rng.integers(clusters, size=3000)]
        )
    vectors = vectors.astype(np.float32)
    vectors_df = table(spark, vectors)
    index = neighbours.build_index(vectors_df, sample_rows=1500, shard_rows=500)
    queries_df = vectors_df.where("vec_id % 10 = 0")

    results = rows(neighbours.search(index, queries_df))
    recall = recall_by_brute_force(results, dict(enumerate(vectors)), 20)
    assert recall >= 0.9
    assert neighbours.measure_recall(index, queries_df) == pytest.approx(recall)
    assert index.cell_sizes.sum() == 3000 and index.visited_share < most_visited


def test_heavily_duplicated_vector_spans_shards_and_ties_break_by_lowest_id(spark):
    other_vectors = np.random.default_rng(2).uniform(-0.1, 0.1, (400, 6)).tolist()
    vectors_df = table(spark, [[0.3, 0.7, 0.1, 0.9, 0.2, 0.6]] * 300 + other_vectors)
    index = neighbours.build_index(vectors_df, shard_rows=50)
    assert index.shards.selectExpr("max(size(entries))").first()[0] < 100
    result_df = neighbours.search(index, vectors_df.where("vec_id = 2"), k=4)
    assert rows(result_df, "rank", "vec_id") == [(1, 0), (2, 1), (3, 3), (4, 4)]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [9.0, 9.0],
    ]
    valid_vectors = [[1.0, 2.0], [1.0, 2.0], [-1.0], [0.5, 0.5, 4.0]]
    ids = [10, 11, 12, 13, 14, 15, None, 1, 1, 2, 3]
    vectors_df = with_conflicting_columns(
        table(spark, invalid_vectors + valid_vectors, ids), "score", "rank"
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("NOT vec_id <=> 3")
    )
    assert rows(result_df) == [
        (1, 1, 3, 1.5),
        (1, 2, 2, -1.0),
        (2, 1, 3, -0.5),
        (2, 2, 1, -1.0),
        (2, 3, 1, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = neighbours.build_index(table(spark, []))
    assert neighbours.search(index, table(spark, [[1.0, 2.0, 3.0]])).collect() == []


def test_search_finds_neighbours_when_query_row_is_heavily_duplicated(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20, 16)).repeat(30, axis=0) + rng.normal(
        0, 0.1, (600, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = [*range(600), *[0] * 300]
    vectors_df = table(spark, points[ids].astype(np.float32), ids)

    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id = 0")
    )
    nearest_ids = 1 + np.argsort(-(points[1:] @ points[0]))[:20]
    assert [
        row.vec_id for row in result_df.orderBy("rank").collect()
    ] == nearest_ids.tolist()
