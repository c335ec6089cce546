"""Build DataFrames from the metrics reported by pipeline stages."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small report DataFrame, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_metrics_df(
    spark: SparkSession, counts: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Flatten per-stage counts into rows of ``stage``, ``metric`` and ``value``."""
    rows = [
        (stage, metric, value)
        for stage, metrics in counts.items()
        for metric, value in metrics.items()
    ]
    return create_report_df(spark, rows, "stage string, metric string, value bigint")
