"""Registry of the queries that run on a directory of tables."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# These packages don't modify their input tables, so they can also run on a daily run's output.
ANALYSES = ("quality", "history", "reports", "network", "estimates")
PACKAGES = ("layers", "warehouse", "plans", *ANALYSES, "streaming")


def all_queries(packages: Sequence[str] = PACKAGES) -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"pitledger.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
