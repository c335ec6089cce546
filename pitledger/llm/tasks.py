"""Helpers for running NumPy kernels in Spark tasks and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import pitledger
from pitledger.storage import files
from pitledger.storage.scratch import scratch_path

# Kernels use tens of bytes of memory per byte of text, so batches are chunked to this size.
CHUNK_BYTES = 1 << 20

# Below this many bytes per core, Spark scans a table with fewer tasks than there are cores.
SMALL_BYTES_PER_CORE = 4 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOCK = Lock()
_CONTEXTS_WITH_PACKAGE = WeakSet()
_SHUFFLE_CLEANUP_JOBS: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch of ``df`` and return its output as a DataFrame."""

    def run_kernel(batches):
        with _release_memory_on_exit():
            for batch in batches:
                yield from kernel(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(run_kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each ``key`` group of ``df``. The caller must bound the group size."""

    def run_kernel(group):
        with _release_memory_on_exit():
            return kernel(group)

    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(run_kernel, schema)


def apply_text_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *inputs: Column
) -> Column:
    """Apply ``kernel`` in chunks as an Arrow UDF. The first input column must be binary."""

    def run_kernel(*arrays):
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        with _release_memory_on_exit():
            return pa.concat_arrays(
                [kernel(*chunk.columns) for chunk in split_batch(batch, "0")]
            )

    ship_package(SparkSession.active())
    return F.arrow_udf(run_kernel, result_type)(*inputs)


def split_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` on row boundaries into chunks of about :data:`CHUNK_BYTES` in ``column``."""
    return split_batch_by_size(
        batch, pc.binary_length(batch[column]).fill_null(0), CHUNK_BYTES
    )


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` by row ``sizes``. A chunk may exceed ``chunk_size`` by less than one row."""
    sizes = sizes.to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // chunk_size, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def slices(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices of at most ``max_rows`` rows."""
    return (batch.slice(start, max_rows) for start in range(0, len(batch), max_rows))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. Large DataFrames are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(cores)
        if CHUNK_BYTES < size_bytes < cores * SMALL_BYTES_PER_CORE
        else df
    )


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within this context, make Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until the next garbage collection, and a job that materializes
    intermediate results needs disk space for all of its shuffles instead of just the largest.
    """
    with _LOCK:
        saved_settings = _SHUFFLE_CLEANUP_JOBS.setdefault(spark, [])
        saved_settings.append(spark.conf.get(_SHUFFLE_CLEANUP, None))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _LOCK:
            if (setting := saved_settings.pop()) is None:
                spark.conf.unset(_SHUFFLE_CLEANUP)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, setting)


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    with _LOCK:
        if sc in _CONTEXTS_WITH_PACKAGE:
            return
        root = Path(pitledger.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        path = f"{scratch_path(spark, 'package')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _CONTEXTS_WITH_PACKAGE.add(sc)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused Arrow memory on exit, so reused workers don't retain memory the JVM needs."""
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        for pool in system_pool, original_pool:
            # release_unused() acts on the default pool, regardless of which pool it is called on.
            pa.set_memory_pool(pool)
            pool.release_unused()
