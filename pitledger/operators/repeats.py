"""Count and remove exact duplicates: rows that match in every column, treating nulls as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.operators.columns import quoted
from pitledger.session import MAX_SHUFFLE_PARTITIONS, get_shuffle_partitions

COPIES = "_copies"
DIGEST = ("_digest_1", "_digest_2")

# After a shuffle by key, one task runs the partial and final aggregates, filling two hash maps. To
# avoid using more memory, it gets a third of a normal partition on average, and at most half.
TASKS_PER_PARTITION = 3
MAX_SKEW = 1.5

# Below roughly this many rows, a separate task and file aren't worth the overhead.
MIN_ROWS_PER_TASK = 50_000


def digest(names: Sequence[str]) -> list[Column]:
    """Return a 128-bit digest of the named columns as the two :data:`DIGEST` columns.

    ``xxhash64`` skips nulls, so each column's null flag is hashed as well. Otherwise, moving a
    value to an adjacent null column would produce the same digest.
    """
    hash_inputs = [f"isnull({name}), {name}" for name in map(quoted, names)]
    return [
        F.expr(f"xxhash64(1, {', '.join(hash_inputs)})").alias(DIGEST[0]),
        F.expr(f"xxhash64(2, {', '.join(reversed(hash_inputs))})").alias(DIGEST[1]),
    ]


def count_duplicates(rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Return each distinct row with its occurrence count in :data:`COPIES`.

    With ``keep``, only those columns are returned. The others still distinguish rows, but are
    shuffled as a 16-byte digest instead of their values. Duplicates are combined map-side, and
    the shuffle key is the whole row, so no single column value can cause skew.
    """
    output_columns = rows.columns if keep is None else list(dict.fromkeys(keep))
    hashed_columns = [name for name in rows.columns if name not in output_columns]
    group_keys = [quoted(name) for name in output_columns] + (
        digest(hashed_columns) if hashed_columns else []
    )
    return rows.groupBy(*group_keys).agg(F.count("*").alias(COPIES)).drop(*DIGEST)


def count_duplicates_clustered(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the result of :func:`count_duplicates`, partitioned by ``key``.

    Duplicates share any key, so they remain co-located. Similar rows compress better in the
    shuffle, and later aggregations on similar columns benefit from map-side combining.

    Repartitioning by key can be skewed and doesn't combine duplicates first. The key columns are
    therefore scanned to count each partition's rows, and skewed partitions are shuffled by the
    whole row instead. Because of the extra scan, ``rows`` should be a materialised table.
    """
    key_columns = [quoted(name) for name in key]
    num_buckets = min(
        TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        MAX_SHUFFLE_PARTITIONS,
    )
    bucket = F.pmod(F.hash(*key_columns), F.lit(num_buckets))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_tasks = min(num_buckets, total_rows // MIN_ROWS_PER_TASK + 1)
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > MAX_SKEW * total_rows / num_tasks
    ]
    if not skewed_buckets:
        return count_duplicates(rows.repartition(num_tasks, *key_columns))
    clustered = count_duplicates(
        rows.where(~bucket.isin(skewed_buckets)).repartition(num_tasks, *key_columns)
    )
    return clustered.union(count_duplicates(rows.where(bucket.isin(skewed_buckets))))


def deduplicate(rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicate rows. See :func:`count_duplicates` for ``keep``."""
    return count_duplicates(rows, keep).drop(COPIES)
