"""Quality checks on a Bronze snapshot, before cleaning masks issues in the raw values."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.layers import silver
from pitledger.operators.columns import quoted, union_tables
from pitledger.operators.repeats import deduplicate
from pitledger.schema import FILE_COLUMNS, VOLUME


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and top value frequency.

    String columns also get counts of blank and padded values, and their maximum length.
    Columns of the same type are unpivoted together, so each is scanned once without a string cast.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    profiles = {
        dtype: _profile_column_group(df, columns, dtype)
        for dtype, columns in columns_by_type.items()
    }
    return union_tables(profiles, "type").drop("type")


def _profile_column_group(df: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    value = F.col("value")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    metrics = [
        F.sum(row_count_if(value.isNull())).alias("null_rows"),
        F.count(value).alias("distinct_values"),
        F.max(row_count_if(value.isNotNull())).alias("top_rows"),
    ]
    if dtype == "string":
        trimmed = F.trim(value)
        metrics += [
            F.sum(row_count_if(trimmed == "")).alias("blank_rows"),
            F.sum(row_count_if((trimmed != "") & (trimmed != value))).alias(
                "padded_rows"
            ),
            F.max(F.length(value)).alias("max_length"),
        ]
    frequencies_df = (
        df.unpivot([], list(map(quoted, columns)), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)).alias("column_name"), F.lit(0).alias("rows")
    )
    return (
        frequencies_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*metrics)
    )


def find_unparseable_dates(bronze_df: DataFrame) -> DataFrame:
    """Summarize date strings that parse to null by column and pattern, with the volume affected.

    A pattern is the string with every digit replaced by 9. Only the few rows with an unparseable
    date are deduplicated.
    """
    unparseable_values = [
        F.when(
            parse(F.col(name), bronze_df.schema[name].dataType).isNull(), F.col(name)
        )
        .cast("string")
        .alias(name)
        for name, parse in silver.DATE_COLUMNS.items()
    ]
    has_unparseable_date = F.coalesce(*unparseable_values).isNotNull()
    unparseable_df = bronze_df.drop(*FILE_COLUMNS).where(
        silver.is_valid() & has_unparseable_date
    )
    return (
        deduplicate(unparseable_df, [VOLUME, *silver.DATE_COLUMNS])
        .select(VOLUME, *unparseable_values)
        .unpivot(VOLUME, None, "column_name", "text")
        .where(F.col("text").isNotNull())
        .groupBy("column_name", F.regexp_replace("text", "[0-9]", "9").alias("pattern"))
        .agg(
            F.count("*").alias("lost_rows"),
            F.sum(VOLUME).alias("volume_bcm"),
            F.min("text").alias("example"),
        )
    )
