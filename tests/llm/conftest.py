"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from tipoff.llm.frames import BROADCAST_BYTES_CONFIG_KEY
from tipoff.sources.local import create_local_dataframe


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory for ``(doc_id, text)`` DataFrames with up to three partitions."""

    def create_df(rows, schema: str = "doc_id long, text string") -> DataFrame:
        return create_local_dataframe(spark, rows, schema).coalesce(3)

    return create_df


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, configure) -> Iterator[None]:
    """Run a test twice: with broadcast joins enabled, and with them disabled to force a shuffle."""
    if request.param == "shuffle":
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set(BROADCAST_BYTES_CONFIG_KEY, -1)
    yield
    spark.conf.unset(BROADCAST_BYTES_CONFIG_KEY)
