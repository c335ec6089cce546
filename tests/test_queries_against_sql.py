"""Compare each query that has a SQL equivalent against DuckDB on sample, dirty and empty tables."""

from concurrent.futures import Future
from importlib import import_module

import pytest

from pitledger.catalogue import all_queries
from pitledger.concurrency import submit_and_wait
from pitledger.layers import sql as layers_sql
from pitledger.streaming import sql as streaming_sql
from tests.support.compare import assert_matches_sql

# Queries not listed here use ``<QUERY_NAME>_SQL`` from their sibling ``sql`` module.
STATEMENTS = {
    "stream_silver_trips": layers_sql.SILVER_TRIPS_SQL,
    "stream_supervisor_mart": layers_sql.MART_SUPERVISOR_SQL,
    "stream_shift_upsert": streaming_sql.KEYED_SHIFT_PRODUCTION_SQL,
    "stream_hourly_output": streaming_sql.HOURLY_OUTPUT_SQL,
    "stream_open_samples": streaming_sql.OPEN_SAMPLES_SQL,
    "stream_truck_sessions": streaming_sql.TRUCK_SESSIONS_SQL,
    "stream_snapshot_upsert": streaming_sql.NEWEST_ROUTE_FIGURES_SQL,
}

EXACT_QUERIES = [
    name for name in all_queries() if name not in all_queries(["estimates"])
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, odd_tables, empty_tables
) -> dict[tuple, Future]:
    """Return a future per selected test. They run concurrently, as none saturates the cores."""
    queries = all_queries()
    dataset_dirs = {
        "sample": data_dir / "sf0.001",
        "odd": odd_tables,
        "empty": empty_tables,
    }

    def compare(case: tuple[str, str]) -> None:
        name, dataset = case
        sql_module = import_module(queries[name].__module__.replace(".queries", ".sql"))
        reference_sql = STATEMENTS.get(name) or getattr(
            sql_module, f"{name.upper()}_SQL"
        )
        assert_matches_sql(
            queries[name](spark, str(dataset_dirs[dataset])),
            reference_sql,
            dataset_dirs[dataset],
        )

    selected = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    return dict(zip(cases, submit_and_wait(spark, compare, cases)))


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
