"""Utilities for shipping this package to executors and running Spark jobs concurrently."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import Context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tipoff.sources.scratch import scratch_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 6

_ARCHIVE = "tipoff-package.zip"
_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so tasks can import it even if it is not installed."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Use an empty context so the archive outlives any enclosing scratch scope; executors that
        # start later still need it.
        archive_path = Context().run(scratch_folder, spark) / _ARCHIVE
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.path)


@cache
def settle_worker() -> None:
    """Exclude a Python worker's existing objects from the garbage collection after each task.

    Scanning the imported libraries takes longer than running a short task.
    """
    gc.freeze()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item in a thread pool, keeping the cluster busy while a job waits."""
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
