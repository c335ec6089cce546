"""Reader for xlsx workbooks.

A workbook is a non-splittable zip archive, so each task reads whole files. The format limits a
sheet to 2**20 rows, which bounds the work per file. Python only extracts the cell strings; all
downstream processing is shared with the CSV exports.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitledger.operators.columns import filter_not_null
from pitledger.sources import xlsx
from pitledger.sources.sheets import (
    HEADER_ROW,
    ROWS_PER_BLOCK,
    file_columns,
    list_skipped_files,
)
from pitledger.storage.scratch import materialise

# Pickle the xlsx parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_PARSED_WORKBOOK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "header": pa.list_(pa.string()),
        "rows": pa.list_(pa.list_(pa.string())),
        "error": pa.string(),
    }
)


def read_workbooks(
    spark: SparkSession, folder: str, header_row: int = HEADER_ROW
) -> tuple[DataFrame, DataFrame]:
    """Read a folder's workbooks and return the sheet blocks and the unreadable files.

    Each unreadable file has an ``error``. A corrupt file produces no data rows, even if it
    could be partially parsed.
    """

    def iter_blocks(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        header = []
        for rows in batched(xlsx.read_first_sheet(content), ROWS_PER_BLOCK):
            header = dict(rows).get(header_row, header)
            if body := [cells for row_number, cells in rows if row_number > header_row]:
                block = {"path": path, "header": header, "rows": body}
                yield pa.RecordBatch.from_pylist([block], _PARSED_WORKBOOK_SCHEMA)

    def parse_file(path: str, content: bytes) -> list[pa.RecordBatch]:
        try:
            return list(iter_blocks(path, content))
        except MemoryError:
            raise
        except Exception as error:
            error_record = {"path": path, "error": f"{type(error).__name__}: {error}"}
            return [pa.RecordBatch.from_pylist([error_record], _PARSED_WORKBOOK_SCHEMA)]

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from parse_file(path.as_py(), content.as_py())

    files_df = spark.read.load(str(folder), "binaryFile")
    contents = files_df.select(F.col("_metadata.file_path").alias("path"), "content")
    parsed_df = materialise(
        contents.mapInArrow(parse_files, from_arrow_schema(_PARSED_WORKBOOK_SCHEMA))
    )
    failed_files = filter_not_null(parsed_df, "error").select(
        *file_columns("path"), "error"
    )
    return (
        parsed_df.where(F.isnull("error")).select(
            *file_columns("path"), "header", "rows"
        ),
        failed_files.unionByName(list_skipped_files(spark, folder)),
    )
