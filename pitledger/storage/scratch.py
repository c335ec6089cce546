"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitledger.errors import PitledgerError
from pitledger.storage import files

_APPLICATION_FOLDER = f"pitledger-{uuid4().hex}"

# Maps each DataFrame returned by materialise to its scratch directory.
_MATERIALISED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames materialised so far in the innermost temporary_steps block.
_STEPS: ContextVar[list[DataFrame]] = ContextVar("steps")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors, cleaned up when the application ends."""
    parent = files.qualify_path(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/{_APPLICATION_FOLDER}"
    )
    files.make_temporary_folder(spark, parent)
    return f"{parent}/{purpose}-{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage as Parquet and read it back.

    Unlike caching, this truncates the lineage and survives executor loss. Unlike ``checkpoint()``,
    it allows downstream column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    materialised_df = spark.read.schema(df.schema).parquet(files.escape_glob(path))
    _MATERIALISED_PATHS[materialised_df] = path
    _STEPS.get([]).append(materialised_df)
    return materialised_df


def materialise_with_metrics(
    df: DataFrame, *metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialise` and collect the named aggregate metrics during the write."""
    observation = Observation()
    return materialise(df.observe(observation, *metric_exprs)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by :func:`materialise`; ignore any others."""
    for df in dfs:
        if path := _MATERIALISED_PATHS.pop(df, None):
            files.remove_if_owned(df.sparkSession, path)


@contextmanager
def temporary_steps() -> Iterator[list[DataFrame]]:
    """Track DataFrames materialised in the block; on exit, release those still in the list."""
    token = _STEPS.set(steps := [])
    try:
        yield steps
    finally:
        _STEPS.reset(token)
        release(*steps)


def releasing_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialise its result and release its intermediate DataFrames."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_steps() as steps:
            result = job(*args, **kwargs)
            if result not in steps:
                result = materialise(result)
            steps.remove(result)
        _STEPS.get([]).append(result)
        return result

    return wrapper


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise PitledgerError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
