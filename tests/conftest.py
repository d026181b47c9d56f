"""Shared fixtures for the SparkSession and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tests.compare import run_sql
from tests.league import build_league, write_tables
from tipoff.plans.holdout_sql import SPLIT_FEATURES
from tipoff.session import build_session
from tipoff.sources.folders import Folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Allow one retry per task to mimic a cluster.
    return build_session("tipoff-tests", "local[*,2]", settings)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def cached(spark, monkeypatch) -> list[tuple[StorageLevel, DataFrame]]:
    """Record a ``(storage level, DataFrame)`` pair for each ``persist`` call during the test."""
    persisted = []
    dataframe_cls = type(spark.range(0))
    original_persist = dataframe_cls.persist

    def record_persist(df: DataFrame, *level: StorageLevel) -> DataFrame:
        persisted.append((original_persist(df, *level).storageLevel, df))
        return df

    monkeypatch.setattr(dataframe_cls, "persist", record_persist)
    return persisted


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about 18,000 games across ten leagues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def league() -> dict[str, list[dict]]:
    return build_league()


@pytest.fixture(scope="session")
def league_dir(league, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("league"), league)


@pytest.fixture(scope="session")
def league_split(league_dir) -> pd.DataFrame:
    """Return the league's valid feature rows, computed by DuckDB, in chronological order."""
    features_pdf = run_sql(SPLIT_FEATURES, league_dir).to_pandas()
    return features_pdf.sort_values("ordinal", ignore_index=True)
