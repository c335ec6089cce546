"""Run independent Spark jobs concurrently to improve cluster utilisation."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def submit_and_wait(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Future[Result]]:
    """Run ``job`` on every item, wait for all to finish, and return the futures in input order.

    Waits even if a job fails, so a retry never races with a write from the failed attempt.
    The jobs inherit the caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Like :func:`submit_and_wait`, but return the results or raise the first exception."""
    return [future.result() for future in submit_and_wait(spark, job, items)]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with :func:`map_concurrently` and return their results."""
    return map_concurrently(spark, lambda job: job(), jobs)
