"""Stored tables for incremental jobs, which read and compact only the partitions they touch.

Versions are published as in ``outputs``, each with one subfolder per partition. A version is a full
snapshot, a change set, or a compaction (a full snapshot of only the partitions it contains).
The hash bucket count grows with the table, so reads scale with batch size rather than table size.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipoff.sources import outputs
from tipoff.sources.folders import Folder, escape_glob

MIN_BUCKETS = 16
BUCKET_ROWS = 250_000
COMPACTED = "compacted"

_PARTITION_COLUMN = "part"
_LAYOUT_FILE = "_layout.json"
_UPSERTED = "_upserted_rows"
# Up to this many partitions are looked up by name. Above that, a full listing is faster.
_MAX_LISTED_PARTITIONS = 1_000


class HashBuckets(NamedTuple):
    """Hash partitioning on ``columns``, targeting about ``BUCKET_ROWS`` rows per bucket.

    The table is rebucketed once the upserted row count reaches the total bucket capacity. This keeps
    the mean bucket size below twice the target and rewrites at most two rows per upserted row.
    The threshold uses table-wide totals, so a hot key cannot trigger repeated rewrites.
    """

    columns: Sequence[str]

    def sized_for(self, rows: int) -> tuple[str, int]:
        """Return the SQL bucket expression and total row capacity for the given row count."""
        num_buckets = max(math.ceil(rows / BUCKET_ROWS), MIN_BUCKETS)
        return (
            f"pmod(xxhash64({', '.join(self.columns)}), {num_buckets})",
            num_buckets * BUCKET_ROWS,
        )


class _Layout(NamedTuple):
    """Table storage metadata. ``room``, if set, is the upserted row count that triggers rebucketing."""

    schema: dict
    partitioning: str
    room: int | None = None


@dataclass(frozen=True)
class PartitionedTable:
    """A keyed Parquet table, partitioned by hash bucket or by a non-null integer SQL expression.

    A key must never move to another partition. An existing table keeps the ``partitioning`` that
    it was last replaced with.
    """

    folder: Folder
    key: Sequence[str]
    partitioning: HashBuckets | str

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(outputs.current_paths(self.folder))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        if isinstance(self.partitioning, HashBuckets):
            layout = _Layout(
                rows.schema.jsonValue(), *self.partitioning.sized_for(rows.count())
            )
        else:
            layout = _Layout(rows.schema.jsonValue(), self.partitioning)

        def write(path: str) -> None:
            _write_partitioned(rows, layout.partitioning, path)
            (self._at(path) / _LAYOUT_FILE).write_bytes(
                json.dumps(layout._asdict()).encode()
            )

        outputs.publish(self.folder, write)

    def upsert(self, rows: DataFrame, delete: Column | None = None) -> None:
        """Upsert like ``StoredTable.upsert``, but apply the compaction threshold per partition."""
        changes = outputs.mark_deleted(rows, delete)
        if not self.exists():
            self.replace(
                changes.filter(~F.col(outputs.DELETED_COLUMN)).drop(
                    outputs.DELETED_COLUMN
                )
            )
            return
        _, partitioning, rebucket_threshold = self._layout()

        def write(path: str) -> None:
            _write_partitioned(changes, partitioning, path)
            if rebucket_threshold is not None:
                upserted_count = (
                    self._upserted_rows() + self._scan([path], changes.schema).count()
                )
                (self._at(path) / _UPSERTED).write_bytes(str(upserted_count).encode())

        outputs.publish(self.folder, write, outputs.CHANGES)
        if (
            rebucket_threshold is not None
            and self._upserted_rows() >= rebucket_threshold
        ):
            self.replace(self.read())
            return
        affected_parts = self._folders_in(outputs.required_paths(self.folder)[-1])
        backlog = Counter(
            part for parts in self._live_folders(affected_parts)[1] for part in parts
        )
        if to_compact := {
            part for part, count in backlog.items() if count >= outputs.MAX_CHANGE_SETS
        }:
            self._compact(to_compact, partitioning)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current state of the given partitions (all by default)."""
        schema = StructType.fromJson(self._layout().schema)
        snapshots, change_sets = self._live_folders(partitions)
        change_schema = StructType(list(schema)).add(outputs.DELETED_COLUMN, "boolean")
        changes = [
            self._scan(folders.values(), change_schema) for folders in change_sets
        ]
        return outputs.apply_changes(
            self._scan(snapshots.values(), schema), changes, self.key
        )

    def partitions(self) -> set[int]:
        """Return the IDs of all partitions that have been written to."""
        snapshots, change_sets = self._live_folders()
        return set(snapshots).union(*change_sets)

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partition IDs for ``rows``, valid only until the next write."""
        parts = rows.selectExpr(self._layout().partitioning).distinct()
        return {part for (part,) in parts.collect()}

    def _compact(self, partitions: set[int], partitioning: str) -> None:
        rows = self.read(partitions)

        def write(path: str) -> None:
            _write_partitioned(rows, partitioning, path)
            # A partition whose rows were all deleted still needs a folder to supersede older versions.
            for part in partitions:
                (self._at(path) / f"{_PARTITION_COLUMN}={part}" / "_COMPACTED").touch()

        outputs.publish(self.folder, write, COMPACTED)

    def _live_folders(
        self, partitions: Collection[int] | None = None
    ) -> tuple[dict[int, str], list[dict[int, str]]]:
        """Return each partition's latest snapshot path and later change paths, grouped by version."""
        snapshots, pending_changes = {}, defaultdict(list)
        for version in outputs.required_paths(self.folder):
            for part, path in self._folders_in(version, partitions).items():
                if version.endswith(outputs.CHANGES):
                    pending_changes[part].append(path)
                else:
                    snapshots[part], pending_changes[part] = path, []
        change_sets = defaultdict(dict)
        for part, paths in pending_changes.items():
            for path in paths:
                change_sets[dirname(path)][part] = path
        return snapshots, [change_sets[version] for version in sorted(change_sets)]

    def _folders_in(
        self, version: str, parts: Collection[int] | None = None
    ) -> dict[int, str]:
        """Map the given partition IDs (all by default) to their folders in ``version``."""
        lookup_by_name = parts and len(parts) <= _MAX_LISTED_PARTITIONS
        pattern = "{" + ",".join(map(str, parts)) + "}" if lookup_by_name else "*"
        paths = self._at(version).glob(f"{_PARTITION_COLUMN}={pattern}")
        folders = {int(path.rpartition("=")[2]): path for path in paths}
        return (
            folders
            if parts is None
            else {part: folders[part] for part in parts if part in folders}
        )

    def _scan(self, folders: Collection[str], columns: StructType) -> DataFrame:
        reader = self.folder.spark.read.schema(columns).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(escape_glob, folders))

    def _layout(self) -> _Layout:
        file = self._at(outputs.required_paths(self.folder)[0]) / _LAYOUT_FILE
        return _Layout(**json.loads(file.read_bytes()))

    def _upserted_rows(self) -> int:
        """Return the upserted row count since the last full snapshot, from the latest change set."""
        files = (
            self._at(path) / _UPSERTED
            for path in outputs.required_paths(self.folder)[::-1]
        )
        return next((int(file.read_bytes()) for file in files if file.exists()), 0)

    def _at(self, path: str) -> Folder:
        return Folder(self.folder.spark, path)


def _write_partitioned(rows: DataFrame, partitioning: str, path: str) -> None:
    """Write partitioned Parquet, rebalanced so small partitions get one file and skewed ones are split."""
    rebalanced = rows.withColumn(_PARTITION_COLUMN, F.expr(partitioning)).hint(
        "rebalance", _PARTITION_COLUMN
    )
    rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(path)
