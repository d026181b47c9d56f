"""The Spark session configuration that the jobs are tuned for."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM does not JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# TCP adds about 45 ms of startup latency per Python task. On a cluster, executor temp paths can
# exceed the Unix socket path limit, so this setting is left to the cluster administrator.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}
# Streaming state has no watermark, so use RocksDB to let it grow beyond the JVM heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tipoff",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    is_local = (master or "").partition("[")[0] == "local"
    defaults = SETTINGS | LOCAL_SETTINGS if is_local else SETTINGS
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
