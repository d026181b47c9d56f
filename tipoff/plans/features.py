"""Build the 60 matchup features for played and upcoming games."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.calendar import (
    CALENDAR_FEATURES,
    calendar_columns,
    serial_to_date,
)
from tipoff.operators.broadcasts import is_broadcastable
from tipoff.operators.cleaning import drop_incomplete
from tipoff.operators.partitioning import (
    Step,
    as_they_are,
    bounded_tasks,
    dealt_by,
    kept_together,
)
from tipoff.operators.team_means import (
    MEAN_COLUMNS,
    TEAM_SIDE_KEY,
    MeanColumnNames,
    are_sides_broadcastable,
    join_sides,
    rename_means_and_add_diffs,
    team_means,
)
from tipoff.plans.game_context import (
    GAME_POSITION,
    RECORD_COLUMNS,
    TEAM_COLUMNS,
    join_standings_by_position,
    join_both_teams,
    records_by_day,
)
from tipoff.plans.loads import (
    UNUSED_GAME_COLUMNS,
    clean_games,
    clean_recent_games,
    clean_standings,
    clean_teams,
)
from tipoff.schemas import AWAY, GAME_DATE, LABEL, ROW_NO, SIDES
from tipoff.sources.inputs import read_input
from tipoff.sources.scratch import materialize

# Feature names of the long-term and the recent-season means, and of their differences.
HISTORY_MEAN_NAMES = MeanColumnNames.from_stems(
    (
        "hist_ppg",
        "hist_fgpercent",
        "hist_ftpercent",
        "hist_fg3percent",
        "hist_apg",
        "hist_reb",
    ),
    [f"diff_hist_{name}" for name in ("ppg", "fg", "ft", "fg3", "apg", "reb")],
)
RECENT_MEAN_NAMES = MeanColumnNames.from_stems(
    ("ppg19", "fgper19", "ftper19", "fg3per19", "apg19", "reb19"),
    [f"diff_{name}19" for name in ("ppg", "fg", "ft", "fg3", "apg", "reb")],
)

FEATURE_FAMILIES = {
    "raw": (
        GAME_DATE,
        "game_id",
        "home_team_id",
        "visitor_team_id",
        "season",
        "team_id_away",
    ),
    "teams": TEAM_COLUMNS,
    "standings": RECORD_COLUMNS,
    "calendar": CALENDAR_FEATURES,
    "history": HISTORY_MEAN_NAMES.columns,
    "recent": RECENT_MEAN_NAMES.columns,
}
FEATURES = tuple(name for family in FEATURE_FAMILIES.values() for name in family)
# IDs stay integers in feature tables so they remain exact join keys. Other features are doubles.
ID_FEATURES = ("game_id", "home_team_id", "visitor_team_id", "team_id_away")
# All features are finite if and only if these are: a finite difference implies two finite means,
# the calendar features are all null or all set, and the rest are integers from complete rows.
FEATURES_TO_VALIDATE = (
    *(f"w_pct{side.suffix}" for side in SIDES),
    "weekday",
    *HISTORY_MEAN_NAMES.difference,
    *RECENT_MEAN_NAMES.difference,
)

_RECENT_MEAN_COLUMNS = tuple(f"{mean_col}_recent" for mean_col in MEAN_COLUMNS)


@dataclass(frozen=True)
class SourceTables:
    """The four raw tables that features are built from."""

    games: DataFrame
    teams: DataFrame
    ranking: DataFrame
    games_recent: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> SourceTables:
        """Read the tables from ``data_dir``, validating each against its schema."""
        tables = ("games", "teams", "ranking", "games_recent")
        return cls(*(read_input(spark, data_dir, table) for table in tables))


def build_matched_games(
    games: DataFrame,
    teams: DataFrame,
    ranking: DataFrame,
    partition_by_day: Step = as_they_are,
) -> DataFrame:
    """Inner-join cleaned games to teams and prior standings, adding all features except the means.

    Duplicate games and both teams' records share the game date. If ``partition_by_day``
    repartitions on it, one shuffle of the games covers deduplication and both joins.
    """
    context = _context_by_day(games, clean_teams(teams), clean_standings(ranking))
    return _match(
        clean_games(partition_by_day(games)), partition_by_day(context), GAME_DATE
    )


def build_game_features(sources: SourceTables) -> DataFrame:
    """Return the matched games with all ``FEATURES``, retaining their box scores.

    The long-term means cover every matched game, including the current one; see
    ``tipoff.plans.team_form`` for point-in-time means. A team without a recent game has
    null recent means, and an invalid date gives null calendar features.
    """
    return LeagueHistory.of(sources).played()


def build_game_features_by_position(sources: SourceTables) -> DataFrame:
    """Like ``build_game_features``, but keep duplicate games and join standings by row position."""
    games = drop_incomplete(sources.games).drop(*UNUSED_GAME_COLUMNS)
    teams = clean_teams(sources.teams)
    teams = F.broadcast(teams) if is_broadcastable(teams) else teams
    num_rows = max(sources.games.count(), sources.ranking.count())
    with dealt_by(games.sparkSession, num_rows, GAME_POSITION) as partition_by_position:
        games = join_standings_by_position(
            games, sources.ranking, "inner", partition_by_position
        )
        matched = materialize(_match(games, teams))
        means = _combine_team_means(matched, drop_incomplete(sources.games_recent))
    return _add_features(
        matched, F.broadcast(means) if are_sides_broadcastable(means) else means
    )


def select_feature_table(games: DataFrame) -> DataFrame:
    """Select ``row_no``, the features and the label, omitting box scores to avoid label leakage."""
    return games.selectExpr(ROW_NO, *_feature_cast_exprs(), LABEL)


@dataclass(frozen=True)
class LeagueHistory:
    """Historical team data used to build features for both played and upcoming games."""

    teams: DataFrame
    standings: DataFrame
    matched: DataFrame
    form: DataFrame
    is_form_broadcast: bool

    @classmethod
    def of(cls, sources: SourceTables) -> LeagueHistory:
        """Build the matched games and team means, materializing both because they are reused."""
        with kept_together(sources.games, GAME_DATE) as partition_by_day:
            games = build_matched_games(
                sources.games, sources.teams, sources.ranking, partition_by_day
            )
            matched = materialize(games)
        means = _combine_team_means(matched, clean_recent_games(sources.games_recent))
        can_broadcast = are_sides_broadcastable(means)
        teams = clean_teams(sources.teams)
        standings = clean_standings(sources.ranking)
        return cls(
            teams,
            standings,
            matched,
            F.broadcast(means) if can_broadcast else means,
            can_broadcast,
        )

    def played(self) -> DataFrame:
        """Return the matched games with their ``FEATURES``."""
        return self.with_means(self.matched)

    def with_means(self, games: DataFrame) -> DataFrame:
        """Add both teams' long-term and recent means, and their differences."""
        return _add_features(games, self.form)

    def arranged(
        self, games: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a ``transform`` that adds columns to played games and does not read the means.

        The means account for most of the row size. When they can be broadcast, they are dropped
        before the transform sorts and materializes the rows, then rejoined without a shuffle.
        """
        with bounded_tasks(games.sparkSession, self.matched.count()):
            if not self.is_form_broadcast:
                return transform(games)
            transformed = transform(
                games.drop(*HISTORY_MEAN_NAMES.columns, *RECENT_MEAN_NAMES.columns)
            )
        added_cols = [name for name in transformed.columns if name not in games.columns]
        return self.with_means(transformed).selectExpr(*games.columns, *added_cols)

    def describe(self, upcoming_games: DataFrame) -> DataFrame:
        """Build ``FEATURES`` for fully populated upcoming games between known, ranked teams."""
        context = _context_by_day(upcoming_games, self.teams, self.standings)
        games = upcoming_games.withColumn(AWAY.box_score_key, F.col(AWAY.team_key))
        matched = _match(games, context, GAME_DATE)
        return self.with_means(matched).selectExpr(*_feature_cast_exprs())


def _context_by_day(
    games: DataFrame, teams: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return the standings record and attributes for each team and game date.

    Joining attributes at this grain avoids two shuffles of the games. The result has about as many
    rows as the games, which the optimiser cannot estimate, so a merge hint prevents a broadcast.
    """
    records = records_by_day(games, standings).drop("standingsdate")
    return records.join(teams, "team_id").hint("merge")


def _match(
    games: DataFrame, lookup: DataFrame, time_col: str | None = None
) -> DataFrame:
    """Inner-join ``lookup`` for both teams and add the calendar features."""
    matched = join_both_teams(games, lookup, time_col, "inner")
    return matched.withColumns(calendar_columns(serial_to_date(F.col(GAME_DATE))))


def _combine_team_means(matched: DataFrame, recent_games: DataFrame) -> DataFrame:
    """Combine long-term and recent means in one table, so games need only one join per team."""
    history_means = team_means(matched).drop("games")
    recent_means = team_means(recent_games).drop("games")
    recent_means = recent_means.withColumnsRenamed(
        dict(zip(MEAN_COLUMNS, _RECENT_MEAN_COLUMNS))
    )
    return materialize(history_means.join(recent_means, list(TEAM_SIDE_KEY), "full"))


def _add_features(matched: DataFrame, means: DataFrame) -> DataFrame:
    games = join_sides(matched, means)
    return rename_means_and_add_diffs(
        rename_means_and_add_diffs(games, HISTORY_MEAN_NAMES),
        RECENT_MEAN_NAMES,
        _RECENT_MEAN_COLUMNS,
    )


def _feature_cast_exprs() -> list[str]:
    return [
        name if name in ID_FEATURES else f"double({name}) AS {name}"
        for name in FEATURES
    ]


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 60 features and label for each cleaned game between known, already ranked teams."""
    return select_feature_table(build_game_features(SourceTables.read(spark, data_dir)))


def matchup_features_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features as row-order-based scripts do: keep duplicates, join standings by position."""
    return select_feature_table(
        build_game_features_by_position(SourceTables.read(spark, data_dir))
    )


def upcoming_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same 60 features for each distinct upcoming game, for scoring by a saved model."""
    upcoming_games = drop_incomplete(
        read_input(spark, data_dir, "upcoming_games")
    ).distinct()
    return LeagueHistory.of(SourceTables.read(spark, data_dir)).describe(upcoming_games)
