import os
from pathlib import Path

import pytest

from pitledger.operators import repeats
from pitledger.session import build_session
from pitledger.storage.lake import Lake
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many plans on few rows, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("pitledger-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_clusters(monkeypatch):
    """Allow small inputs to be clustered into many partitions, simulating a large dataset."""
    monkeypatch.setattr(repeats, "MIN_ROWS_PER_TASK", 1)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    return write_empty_tables(tmp_path_factory.mktemp("empty-tables"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")
