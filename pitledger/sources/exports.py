"""Readers for CSV sheet exports with title lines above the header.

Spark's CSV reader can't skip title lines or handle a column order that varies between files,
so exports are read as text and parsed into cells with SQL expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitledger.functions.text import csv_cells
from pitledger.operators.joins import lookup_join
from pitledger.schema import FILE_COLUMNS
from pitledger.sources.sheets import HEADER_ROW, ROWS_PER_BLOCK, file_columns
from pitledger.storage.scratch import materialise

WHOLE_FILE_BYTES = 16 * 1024 * 1024

_BYTE_ORDER_MARK = "\ufeff"


def read_exports(
    spark: SparkSession,
    folder: str,
    header_row: int = HEADER_ROW,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all exports in a folder into sheet blocks, using :func:`read_by_size`."""
    contents, lines = read_by_size(spark, folder, whole_file_bytes)
    blocks = blocks_from_content(contents, header_row)
    return (
        blocks
        if lines is None
        else blocks.unionByName(blocks_from_lines(lines, header_row))
    )


def read_by_size(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> tuple[DataFrame, DataFrame | None]:
    """Return the contents of small exports and the lines of large ones (``None`` if none exist).

    Files up to ``whole_file_bytes`` are read whole, which avoids a shuffle. Larger files are
    split across tasks, so one huge export is no slower than many small ones.
    """
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    lines = read_lines(spark, str(folder)).where(~is_small)
    return read_contents(spark, folder, is_small), None if lines.isEmpty() else lines


def read_contents(
    spark: SparkSession, folder: str, condition: Column | str = "true"
) -> DataFrame:
    """Read each export in a folder as one row: ``file_id``, ``file_name`` and full ``content``."""
    return (
        spark.read.text(str(folder), wholetext=True)
        .where(condition)
        .select(*file_columns("_metadata.file_path"), F.col("value").alias("content"))
    )


def split_content(contents: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` (empty if missing) and ``body`` lines."""
    lines, newline = F.col("lines"), F.lit("\n")
    normalised_content = F.replace(F.concat("content", newline), F.lit("\r\n"), newline)
    return (
        contents.withColumn("lines", F.split(normalised_content, "\n"))
        .withColumn("header", _parse_header(F.get(lines, header_row - 1), header_row))
        .withColumn("body", F.slice(lines, header_row + 1, F.size(lines)))
        .drop("content", "lines")
    )


def blocks_from_content(contents: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Build sheet blocks from exports read as one ``content`` string per file."""
    offsets = F.sequence(F.lit(0), F.size("body"), F.lit(ROWS_PER_BLOCK))
    chunks = F.transform(
        offsets, lambda offset: F.slice("body", offset + 1, ROWS_PER_BLOCK)
    )
    return (
        split_content(contents, header_row)
        .select(*FILE_COLUMNS, "header", F.explode(chunks).alias("lines"))
        .select(*FILE_COLUMNS, "header", F.transform("lines", csv_cells).alias("rows"))
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read exports line by line for :func:`blocks_from_lines`. A bare CR is not a line break."""
    return spark.read.text(paths, lineSep="\n")


def blocks_from_lines(lines: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Build sheet blocks from exports read line by line.

    The title lines and header are in a file's first split, so only that split needs line
    numbers. The other splits get the header through a lookup join. Every file with a header
    produces at least one block, which may contain no records.
    """
    lines_with_offset = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    line, line_number = F.col("line"), F.col("number")
    first_splits = (
        lines_with_offset.where(F.col("offset") == 0)
        .withColumn("scan_order", F.monotonically_increasing_id())
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy("path").orderBy("scan_order")),
        )
    )
    headers = first_splits.where(line_number == header_row).select(
        "path", *file_columns("path"), _parse_header(line, header_row).alias("header")
    )
    body_line = F.when(line_number > header_row, line).otherwise("").alias("line")
    body = first_splits.where(line_number >= header_row).select(
        "path", "offset", body_line
    )
    body = body.unionByName(lines_with_offset.where(F.col("offset") > 0))
    return lookup_join(body, materialise(headers), ["path"]).select(
        *FILE_COLUMNS, "header", F.array(csv_cells(line)).alias("rows")
    )


def line_checksums(lines: DataFrame) -> DataFrame:
    """Compute a ``checksum`` per ``file_id`` for exports read line by line.

    Within a scan, files of equal size have the same split boundaries, so each line is hashed with
    its split offset and its position in that split. Only the hashes are shuffled, not the text.
    Checksums are not comparable across scans.
    """
    line_hashes = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.xxhash64("value").alias("line"),
    ).withColumn("scan_order", F.monotonically_increasing_id())
    window = Window.partitionBy("file_path", "file_block_start").orderBy("scan_order")
    position_hash = F.xxhash64(
        "file_size", "file_block_start", F.row_number().over(window), "line"
    )
    return (
        line_hashes.withColumn("line", position_hash)
        .groupBy("file_path")
        .agg(F.hex(F.bit_xor("line")).alias("checksum"))
        .select(file_columns("file_path")[0], "checksum")
    )


def _parse_header(line: Column, line_number: int) -> Column:
    header_line = F.ltrim(line, F.lit(_BYTE_ORDER_MARK)) if line_number == 1 else line
    return F.when(header_line != "", csv_cells(header_line)).otherwise(F.array())
