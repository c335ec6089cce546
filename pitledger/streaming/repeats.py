"""Streaming deduplication with no watermark, so duplicates are dropped however late they arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitledger.layers import silver
from pitledger.operators.columns import quoted
from pitledger.operators.repeats import DIGEST, digest
from pitledger.schema import ENTERED_AT


def deduplicate_stream(
    df: DataFrame,
    output_cols: Sequence[str] | None = None,
    ignore_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop duplicate rows and return ``output_cols`` (default: all). State holds only row hashes.

    Unlike a batch query, a stream does no partial deduplication before the shuffle, so all
    duplicates of a row go to one task. To limit skew, each Arrow batch is first deduplicated
    map-side. Columns in ``ignore_cols`` are excluded from the comparison.
    """
    key_cols = list(DIGEST)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    selected_cols = map(quoted, dict.fromkeys(output_cols or df.columns))
    hashed_df = df.select(*selected_cols, *digest(df.drop(*ignore_cols).columns))
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(key_cols)
        .drop(*key_cols)
    )


def clean_trip_stream(
    raw: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean raw trips into Silver ``columns`` (default: all), keeping each trip's first arrival."""
    return silver.standardise(
        deduplicate_stream(raw.where(silver.is_valid()), columns, [ENTERED_AT])
    )
