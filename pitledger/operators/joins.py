"""Join group aggregates back to their rows without shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the columns of ``lookup_df`` to ``df`` with a null-safe join on ``keys``.

    An aggregate followed by this join replaces a window over the group, which would sort a hot
    key's rows in a single task. There is no broadcast hint, so Spark only broadcasts a lookup
    table below the size threshold. Above it, null-safe keys give each side its own shuffle,
    which is the plan shape adaptive query execution needs to split a skewed key across tasks.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def replace_values(df: DataFrame, column: str, replacements: DataFrame) -> DataFrame:
    """Replace values in ``column`` using an (old, new) mapping table, keeping unmapped values."""
    return (
        lookup_join(df, replacements.toDF(column, "_replacement"), [column], "left")
        .withColumn(column, F.coalesce("_replacement", column))
        .drop("_replacement")
    )
