"""Quality checks for export files, given as rows of ``file_id``, ``file_name`` and ``content``.

Files that are too large for one task are passed as ``lines_df`` instead, with the same results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.text import NULL_MARKERS, csv_cells, is_filled
from pitledger.operators.joins import lookup_join
from pitledger.schema import REQUIRED_COLUMNS
from pitledger.sources.exports import (
    blocks_from_content,
    blocks_from_lines,
    line_checksums,
    split_content,
)
from pitledger.sources.sheets import is_record, find_header_indices, records
from pitledger.storage.scratch import materialise


def check_headers(
    exports_df: DataFrame, lines_df: DataFrame | None = None
) -> DataFrame:
    """Report each file's ``status``, record count and missing required columns, and flag duplicates.

    The status is the first match among ``skipped`` (null content), ``no_header``,
    ``missing_columns``, ``no_records`` and ``ok``. For a duplicate, ``copy_of`` is the lowest file
    ID with the same content. Files are compared by checksum to avoid shuffling their contents.
    """
    missing_columns = F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), "header")
    file_stats_df = materialise(
        _summarize_files(exports_df, lines_df).select(
            "file_id",
            "checksum",
            "records",
            F.size("header").alias("columns"),
            F.array_join(missing_columns, ",").alias("missing_columns"),
        )
    )
    originals_df = file_stats_df.groupBy("checksum").agg(
        F.min("file_id").alias("original")
    )
    status = (
        F.when(F.isnull("checksum"), "skipped")
        .when(F.col("columns") == 0, "no_header")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("records") == 0, "no_records")
        .otherwise("ok")
    )
    return lookup_join(file_stats_df, originals_df, ["checksum"]).select(
        "file_id",
        status.alias("status"),
        F.zeroifnull("records").cast("bigint").alias("records"),
        "missing_columns",
        F.when(F.isnotnull("checksum"), F.nullif("original", "file_id")).alias(
            "copy_of"
        ),
    )


def profile_export_columns(
    exports_df: DataFrame, lines_df: DataFrame | None = None
) -> DataFrame:
    """Count the files containing each column, and its populated, empty and null-marker cells.

    ``dropped`` flags columns with no populated cells, which are omitted from Bronze.
    """
    blocks_df = blocks_from_content(exports_df)
    headers_df = split_content(exports_df).select("file_id", "header")
    if lines_df is not None:
        large_file_blocks_df = blocks_from_lines(lines_df)
        blocks_df = blocks_df.unionByName(large_file_blocks_df)
        headers_df = headers_df.union(
            large_file_blocks_df.select(headers_df.columns).distinct()
        )

    column_names = F.array_except("header", F.lit([""]))
    column_indices = F.map_from_arrays(column_names, find_header_indices(column_names))
    cell = F.get("cells", "place")
    cell_category = (
        F.when(is_filled(cell), "filled_cells")
        .when(cell.isin(*NULL_MARKERS), "marker_cells")
        .otherwise("empty_cells")
    )
    # Use explode_outer: with explode, Spark would push a non-empty filter down to the scan and
    # re-parse each file once per header column.
    cells_df = (
        records(blocks_df.withColumn("places", column_indices))
        .select("cells", F.explode_outer("places").alias("column_name", "place"))
        .select("column_name", cell_category.alias("kind"))
    )
    header_columns_df = headers_df.select(
        F.explode(column_names).alias("column_name"), F.lit("files").alias("kind")
    )
    metric_names = ("files", "filled_cells", "empty_cells", "marker_cells")
    return (
        header_columns_df.unionByName(cells_df)
        .groupBy("column_name")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in metric_names))
        .where(F.col("files") > 0)
        .withColumn("dropped", F.col("filled_cells") == 0)
    )


def _summarize_files(exports_df: DataFrame, lines_df: DataFrame | None) -> DataFrame:
    """Return each file's ``checksum``, ``header`` (empty if absent) and number of ``records``."""
    record_count = F.size(F.filter("body", lambda line: is_record(csv_cells(line))))
    parsed_df = split_content(exports_df.withColumn("checksum", F.sha2("content", 256)))
    small_files_df = parsed_df.select(
        "file_id", "checksum", "header", record_count.alias("records")
    )
    if lines_df is None:
        return small_files_df
    total_block_records = F.sum(F.size(F.filter("rows", is_record))).alias("records")
    record_counts_df = (
        blocks_from_lines(lines_df)
        .groupBy("file_id", "header")
        .agg(total_block_records)
    )
    large_files_df = line_checksums(lines_df).join(record_counts_df, "file_id", "left")
    return small_files_df.unionByName(
        large_files_df.withColumn("header", F.coalesce("header", F.array()))
    )
