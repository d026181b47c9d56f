"""Merge the feed of game results and corrections into stored tables.

Each stored game records the version of its source message and is only replaced by a newer one.
Merges are therefore idempotent under duplicate deliveries, late arrivals and reruns after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.cleaning import drop_incomplete, latest_per_key
from tipoff.operators.joins import lookup_join
from tipoff.operators.team_means import average_box_scores, unpivot_box_scores
from tipoff.plans.loads import clean_recent_games
from tipoff.schemas import BOX_SCORE_COLUMNS, GAME_COLUMNS, ROW_NO
from tipoff.sources.folders import Folder
from tipoff.sources.inputs import read_input
from tipoff.sources.outputs import StoredTable
from tipoff.sources.partitioned import HashBuckets, PartitionedTable
from tipoff.sources.scratch import materialize, output_folder

GAME_KEY = ("game_id",)
VERSION_COLUMNS = ("sent_at", "update_id")
RECENT_SEASON = 2019

_NULL_VERSION_EXPRS = (
    "CAST(NULL AS timestamp_ntz) AS sent_at",
    "CAST(NULL AS bigint) AS update_id",
)


def get_latest_results(feed: DataFrame) -> DataFrame:
    """Return the latest complete message per game. Half-time scores lack a label and are dropped."""
    return latest_per_key(drop_incomplete(feed), GAME_KEY, VERSION_COLUMNS)


def _get_newer_results(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest results newer than ``existing``, with its columns suffixed ``_stored``."""
    return lookup_join(
        get_latest_results(feed), existing, GAME_KEY, suffix="_stored"
    ).filter(
        "update_id_stored IS NULL OR (sent_at, update_id) > (sent_at_stored, update_id_stored)"
    )


def init_results_table(table: StoredTable, games: DataFrame) -> None:
    """Initialise ``table`` with the last complete exported row per game, marked ``kept``."""
    latest = latest_per_key(drop_incomplete(games), GAME_KEY, [ROW_NO])
    table.replace(
        latest.selectExpr(*GAME_COLUMNS, *_NULL_VERSION_EXPRS, "'kept' AS merge_action")
    )


def merge_results(table: StoredTable, feed: DataFrame) -> None:
    """Upsert any batch of feed messages into a table created by ``init_results_table``."""
    updates = _get_newer_results(
        feed, table.read().select(*GAME_KEY, *VERSION_COLUMNS, "merge_action")
    )
    was_exported = F.col("merge_action_stored").isin("kept", "updated")
    action = F.when(was_exported, "updated").otherwise("inserted")
    table.upsert(
        updates.select(*GAME_COLUMNS, *VERSION_COLUMNS, action.alias("merge_action"))
    )


@dataclass(frozen=True)
class IncrementalTeamMeans:
    """Team means grouped by side and ``per``, stored in ``folder`` with their source games.

    Games are stored twice, partitioned by game and by team, so that a batch of messages reads
    only the partitions of the affected games and teams.
    """

    folder: Folder
    per: Sequence[str] = ()

    @property
    def means(self) -> PartitionedTable:
        """The table of team means."""
        team_key = ("team_id", *self.per)
        return PartitionedTable(
            self.folder / "means", (*team_key, "side"), HashBuckets(team_key)
        )

    @property
    def scores(self) -> PartitionedTable:
        """The box scores from which the means are computed."""
        means = self.means
        return PartitionedTable(
            self.folder / "scores", (*means.key, *GAME_KEY), means.partitioning
        )

    @property
    def games(self) -> PartitionedTable:
        """The current version of each game, stored so that a correction can retract it."""
        return PartitionedTable(self.folder / "games", GAME_KEY, HashBuckets(GAME_KEY))

    def start_from(self, games: DataFrame) -> None:
        """Initialise the tables from exported ``games``."""
        self.scores.replace(self._box_scores(games))
        self.means.replace(average_box_scores(self.scores.read(), self.per))
        self.games.replace(games.selectExpr(*self._game_columns, *_NULL_VERSION_EXPRS))

    def apply(self, feed: DataFrame) -> None:
        """Incrementally update the means from any batch of feed messages.

        Only the affected means are recomputed, from their games rather than by subtraction, so
        rounding errors do not accumulate. The games table is written last: if the job fails
        before then, a rerun treats the same messages as new and reprocesses them.
        """
        existing = self.games.read(self.games.partitions_of(feed))
        versions = existing.select(*GAME_KEY, *VERSION_COLUMNS).dropna()
        updates = materialize(
            _get_newer_results(feed, versions).select(
                *self._game_columns, *VERSION_COLUMNS
            )
        )
        if updates.isEmpty():
            return
        # Also retract stale messages, in case an interrupted run had applied one.
        known_versions = existing.union(drop_incomplete(feed).select(*existing.columns))
        retractions = lookup_join(
            known_versions, updates.select(*GAME_KEY), GAME_KEY, how="left_semi"
        )
        score_key = list(self.scores.key)
        mean_key = list(self.means.key)
        score_changes = self._box_scores(retractions).select(*score_key).distinct()
        score_changes = materialize(
            score_changes.join(self._box_scores(updates), score_key, "left")
        )
        self.scores.upsert(score_changes, delete=F.col("pts").isNull())

        affected_keys = score_changes.select(*mean_key).distinct()
        scores = self.scores.read(self.scores.partitions_of(score_changes))
        new_means = average_box_scores(
            lookup_join(scores, affected_keys, mean_key, how="left_semi"), self.per
        )
        self.means.upsert(
            affected_keys.join(new_means, mean_key, "left"),
            delete=F.col("games").isNull(),
        )
        self.games.upsert(updates)

    def _box_scores(self, games: DataFrame) -> DataFrame:
        return unpivot_box_scores(games, [*GAME_KEY, *self.per])

    @property
    def _game_columns(self) -> tuple[str, ...]:
        return (*GAME_KEY, *self.per, *BOX_SCORE_COLUMNS)


def upsert_game_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``game_results`` by game, initialising it from the export if missing."""
    table = StoredTable(output_folder(spark, output_dir) / "game_results", GAME_KEY)
    if not table.exists():
        init_results_table(table, read_input(spark, data_dir, "games"))
    merge_results(table, read_input(spark, data_dir, "game_updates"))
    return table.read().drop("sent_at")


def refresh_recent_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = RECENT_SEASON,
) -> DataFrame:
    """Apply the season's messages to ``recent_means``, initially built from the recent export."""
    means_store = IncrementalTeamMeans(
        output_folder(spark, output_dir) / "recent_means"
    )
    if not means_store.games.exists():
        means_store.start_from(
            clean_recent_games(read_input(spark, data_dir, "games_recent"))
        )
    means_store.apply(
        read_input(spark, data_dir, "game_updates").filter(F.col("season") == season)
    )
    return means_store.means.read()
