"""Column operators that handle arbitrary column names, such as spreadsheet headers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.errors import MissingColumnsError


def quoted(name: str) -> str:
    """Quote a column name so that it resolves even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a single error listing any ``columns`` missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables by column name, prepending the source table's name. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
