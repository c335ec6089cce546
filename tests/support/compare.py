"""Helpers for comparing DataFrames with expected results from DuckDB or plain Python."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, tables_dir: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, query: str, tables_dir: Path) -> None:
    """Assert that the DataFrame matches the query's schema and rows, ignoring row order."""
    assert_same_table(result.toArrow(), run_sql(query, tables_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _cast_timestamps_to_utc(actual)
    expected = _cast_timestamps_to_utc(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with naive UTC timestamps and nulls last."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        _to_tuples(_cast_timestamps_to_utc(selected_df.toArrow())), key=_nulls_last_key
    )


def values(result: DataFrame, column: str) -> list:
    """Collect the sorted values of one column."""
    return [value for (value,) in rows(result, column)]


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _nulls_last_key(row) -> list[tuple]:
    return [(value is None, value) for value in row]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    return _nulls_last_key(exact_values), [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
