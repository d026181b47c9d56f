"""Streaming jobs for games and results. Late data is always accepted, so state has no watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.cleaning import drop_incomplete
from tipoff.plans.result_feed import GAME_KEY, IncrementalTeamMeans, get_latest_results
from tipoff.schemas import DOUBLE, GAME_SCHEMA, ROW_NO
from tipoff.sources.outputs import StoredTable
from tipoff.sources.scratch import output_folder
from tipoff.streaming.runner import AVAILABLE_NOW, TriggerConfig, empty_batch_like


def stream_clean_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and append complete games, regardless of how late a duplicate arrives.

    The state store holds a SHA-256 digest per game instead of the full row, which can be large.
    """
    folder = output_folder(spark, output_dir) / "stream_clean_games"
    # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
    normalized_cols = (
        (F.col(f.name) + 0 if f.dataType == DOUBLE else F.col(f.name))
        for f in GAME_SCHEMA
    )
    games = (
        drop_incomplete(pace.read(spark, data_dir, "games"))
        .withColumn(
            "digest", F.unhex(F.sha2(F.to_json(F.struct(*normalized_cols)), 256))
        )
        .dropDuplicates(["digest"])
        .drop("digest", ROW_NO)
    )
    table_path = (folder / "games").path
    pace.run(games.writeStream.format("parquet").option("path", table_path), folder)
    return spark.read.schema(GAME_SCHEMA).parquet(table_path)


def stream_latest_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the latest complete feed message for each game."""
    folder = output_folder(spark, output_dir) / "stream_latest_results"
    latest = get_latest_results(pace.read(spark, data_dir, "game_updates"))
    return pace.upsert(latest, StoredTable(folder / "results", GAME_KEY), folder)


def stream_team_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each team's home and away means per season; corrections replace earlier results."""
    folder = output_folder(spark, output_dir) / "stream_team_means"
    feed = drop_incomplete(pace.read(spark, data_dir, "game_updates"))
    team_means = IncrementalTeamMeans(folder, per=["season"])
    if not team_means.games.exists():
        team_means.start_from(empty_batch_like(feed))
    pace.for_each_batch(feed, lambda messages, _: team_means.apply(messages), folder)
    return team_means.means.read()
