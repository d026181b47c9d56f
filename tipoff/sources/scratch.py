"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import atexit
import gc
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tipoff.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Operations that shuffle many copies of each row run in batches of about this size.
WAVE_BYTES = 8 << 30

_early_cleanup: ContextVar[ExitStack | None] = ContextVar("early_cleanup", default=None)


def checkpoint_root(spark: SparkSession) -> Folder:
    """Return the shared folder configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset; they fall back to a temporary folder removed on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tipoff-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        root = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return Folder(spark, root)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that is removed when the application ends."""
    folder = checkpoint_root(spark) / f"tipoff-{uuid.uuid4().hex}"
    folder.create_temporary()
    if cleanup := _early_cleanup.get():
        cleanup.callback(folder.remove_temporary)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Remove scratch folders created in this context on exit. Intended for long-running loops."""
    with ExitStack() as cleanup:
        cleanup.callback(_early_cleanup.reset, _early_cleanup.set(cleanup))
        yield


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch folder."""
    return Folder(spark, str(output_dir)) if output_dir else scratch_folder(spark)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to scratch space.

    Parquet is used instead of ``checkpoint()`` because it is compressed, supports column pruning,
    and gives the planner accurate size statistics. The result is read back with ``spark``, which
    defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = (scratch_folder(spark) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffles and broadcasts from completed steps.

    Spark only detects them during driver garbage collection, which rarely runs on an idle driver.
    """
    gc.collect()
    # Spark's threads retain their last event, and therefore its plan, until the next event arrives.
    spark.range(1).collect()
    # Py4J reports dropped references once a second.
    time.sleep(1.5)
    with suppress(Py4JJavaError):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    spark.sparkContext._jvm.System.gc()
