"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from droughtmart.session import build_session
from droughtmart.sources.store import Store
from tests import awkward
from tests.builders import dimensions
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to expose accidental conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    """Return the path to the five-station dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    """Return the path to the fifty-station dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data(tmp_path):
    """Return a factory that writes the default dimensions and any given tables to a new directory."""
    data_dirs = (tmp_path / f"data-{i}" for i in range(9))
    return lambda **tables: write_tables(next(data_dirs), {**dimensions(), **tables})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
