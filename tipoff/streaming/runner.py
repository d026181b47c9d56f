"""Helpers for running checkpointed streaming queries.

Spark may replay a micro-batch after a restart. Every job here therefore upserts on a key derived
deterministically from the batch, which makes writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tipoff.session import STREAM_SETTINGS
from tipoff.sources.folders import Folder
from tipoff.sources.inputs import read_input_stream
from tipoff.sources.outputs import StoredTable
from tipoff.sources.scratch import materialize, short_lived_scratch


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    By default the query processes all available files and stops, which suits scheduled jobs.
    With an ``interval`` such as ``"1 minute"`` it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return read_input_stream(spark, data_dir, table, self.files_per_batch)

    def run(self, writer: DataStreamWriter, folder: Folder) -> None:
        """Run ``writer`` with its checkpoint in ``folder``, resuming if one exists.

        ``STREAM_SETTINGS`` provides query defaults for any settings not set on the session.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", (folder / "checkpoint").path)
        conf = folder.spark.conf
        with ExitStack() as cleanup:
            for name in STREAM_SETTINGS.keys() - conf.getAll.keys():
                conf.set(name, STREAM_SETTINGS[name])
                cleanup.callback(conf.unset, name)
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(
        self, stream: DataFrame, table: StoredTable, folder: Folder
    ) -> DataFrame:
        """Upsert a streaming aggregate grouped by the table's key and return the table's contents."""
        writer = stream.writeStream.outputMode("update")
        self.run(
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)), folder
        )
        return table.read(if_absent=empty_batch_like(stream))

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        folder: Folder,
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its batch ID.

        The batch is materialized first, so it can be read more than once and is bound to the
        caller's session, where adaptive skew join handling applies.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                batch_fn(materialize(batch_df, folder.spark), batch_id)

        self.run(stream.writeStream.foreachBatch(process_batch), folder)


AVAILABLE_NOW = TriggerConfig()


def empty_batch_like(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of ``stream``."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)
