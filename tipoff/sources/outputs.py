"""Atomic, versioned writes for tables, CSV reports and models.

Nothing is written in place. Each write goes to a new numbered subfolder and is committed by a
marker file, so readers never see partial output, even after a job failure. Superseded versions
are left to the owner's retention policy. Each output supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from posixpath import basename, dirname

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tipoff.operators.cleaning import latest_per_key
from tipoff.sources.folders import Folder

PUBLISHED_MARKER = "_PUBLISHED"
FULL, CHANGES = "full", "changes"
MAX_CHANGE_SETS = 16
DELETED_COLUMN = "_deleted"


def publish(output: Folder, write_fn: Callable[[str], None], kind: str = FULL) -> None:
    """Write the next version of ``output`` using ``write_fn``, then commit it with a marker file."""
    existing_versions = [
        int(basename(path).partition("-")[0]) for path in output.glob("[0-9]*-*")
    ]
    version_folder = output / f"{max(existing_versions, default=0) + 1:010d}-{kind}"
    write_fn(version_folder.path)
    (version_folder / PUBLISHED_MARKER).touch()


def current_paths(output: Folder) -> list[str]:
    """Return the paths of the latest full snapshot and the change sets published after it."""
    published = [
        dirname(marker) for marker in output.glob(f"[0-9]*-*/{PUBLISHED_MARKER}")
    ]
    snapshot_indices = [
        index for index, path in enumerate(published) if path.endswith(FULL)
    ]
    return published[snapshot_indices[-1] :] if snapshot_indices else []


def required_paths(output: Folder) -> list[str]:
    """Return ``current_paths``, raising ``FileNotFoundError`` if nothing has been published."""
    paths = current_paths(output)
    if not paths:
        raise FileNotFoundError(f"Nothing has been published in {output.path}")
    return paths


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table that supports overwrites and, if it has a ``key``, upserts."""

    folder: Folder
    key: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether this table has a committed version."""
        return bool(current_paths(self.folder))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        publish(self.folder, rows.write.parquet)
        return self.folder.spark.read.schema(rows.schema).parquet(
            *current_paths(self.folder)
        )

    def upsert(self, rows: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``rows`` (one per key), replacing all stored rows with a matching key.

        Rows matching ``delete`` remove their key. Only the changes are written, so the cost
        scales with their size; they are compacted into a snapshot every ``MAX_CHANGE_SETS`` upserts.
        """
        changes = mark_deleted(rows, delete)
        version_count = len(current_paths(self.folder))
        if not version_count:
            publish(self.folder, _drop_deleted(changes).write.parquet)
            return
        publish(self.folder, changes.write.parquet, CHANGES)
        if version_count >= MAX_CHANGE_SETS:
            self.replace(self.read())

    def read(self, if_absent: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned rows."""
        if if_absent is not None and not self.exists():
            return if_absent
        snapshot_path, *change_paths = required_paths(self.folder)
        spark = self.folder.spark
        snapshot = spark.read.parquet(snapshot_path)
        reader = spark.read.schema(
            StructType(list(snapshot.schema)).add(DELETED_COLUMN, "boolean")
        )
        return apply_changes(
            snapshot, list(map(reader.parquet, change_paths)), self.key
        )


def mark_deleted(rows: DataFrame, delete: Column | None) -> DataFrame:
    """Convert ``rows`` to a change set, marking those that match ``delete`` as tombstones."""
    return rows.withColumn(DELETED_COLUMN, F.lit(False) if delete is None else delete)


def apply_changes(
    snapshot: DataFrame, change_sets: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Merge ``change_sets`` into ``snapshot``, applying the latest change for each key."""
    if not change_sets:
        return snapshot
    versioned = (
        df.withColumn("_version", F.lit(n)) for n, df in enumerate(change_sets)
    )
    changes = reduce(DataFrame.union, versioned)
    latest_changes = latest_per_key(changes, key, ["_version"]).drop("_version")
    unchanged = snapshot.join(changes.select(*key), list(key), "left_anti")
    return _drop_deleted(latest_changes).unionByName(unchanged)


def _drop_deleted(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)


def write_csv_report(report: DataFrame, output: Folder) -> None:
    """Publish a small, sorted report as one CSV file with a header, encoding arrays as JSON."""
    columns = [
        (
            F.to_json(field.name).alias(field.name)
            if isinstance(field.dataType, ArrayType)
            else F.col(field.name)
        )
        for field in report.schema
    ]
    publish(
        output,
        report.select(*columns).coalesce(1).write.options(header=True, escape='"').csv,
    )


def read_csv_report(output: Folder, schema: StructType) -> DataFrame:
    """Read a report published by ``write_csv_report`` and cast it to ``schema``."""
    raw_df = output.spark.read.csv(required_paths(output), header=True, escape='"')
    return raw_df.select(
        *(
            (
                F.from_json(field.name, field.dataType).alias(field.name)
                if isinstance(field.dataType, ArrayType)
                else F.col(field.name).cast(field.dataType)
            )
            for field in schema
        )
    )


def save_model(model: PipelineModel, output: Folder) -> None:
    """Publish a fitted pipeline, including its feature list and scaling."""
    publish(output, model.save)


def load_model(output: Folder) -> PipelineModel:
    """Load the latest published pipeline from ``output``."""
    return PipelineModel.load(required_paths(output)[0])
