"""Compute each team's home and away box score averages and join them to games."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.broadcasts import is_broadcastable
from tipoff.operators.joins import lookup_join
from tipoff.schemas import AWAY, GAME_DATE, HOME, SIDES, STATISTICS

TEAM_SIDE_KEY = ("team_id", "side")
MEAN_COLUMNS = tuple(f"mean_{statistic}" for statistic in STATISTICS)


@dataclass(frozen=True)
class MeanColumnNames:
    """Output column names for one family of means, in ``STATISTICS`` order."""

    home: tuple[str, ...]
    away: tuple[str, ...]
    difference: tuple[str, ...]

    @classmethod
    def from_stems(
        cls, stems: Sequence[str], diff_names: Sequence[str]
    ) -> MeanColumnNames:
        """Build the home and away column names by appending each side's suffix to ``stems``."""
        home, away = (tuple(stem + side.suffix for stem in stems) for side in SIDES)
        return cls(home, away, tuple(diff_names))

    def prefixed(self, prefix: str) -> MeanColumnNames:
        """Return a copy with prefixed names, so a row can hold a second version of the means."""
        return MeanColumnNames(
            *(tuple(prefix + name for name in names) for names in astuple(self))
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names: home means, away means, then differences (home minus away)."""
        return (*self.home, *self.away, *self.difference)


def unpivot_box_scores(games: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot each game into two rows of ``extra_keys``, ``team_id``, ``side`` and statistics."""
    structs = [
        f"struct({side.box_score_key} AS team_id, '{side.name}' AS side, "
        f"{', '.join(f'{name}_{side.name} AS {name}' for name in STATISTICS)})"
        for side in SIDES
    ]
    return games.selectExpr(*extra_keys, f"inline(array({', '.join(structs)}))")


def average_box_scores(
    box_scores: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count and average the output of ``unpivot_box_scores`` by team, side and ``extra_keys``."""
    return box_scores.groupBy("team_id", *extra_keys, "side").agg(
        F.count("*").alias("games"),
        *(
            F.avg(statistic).alias(mean_col)
            for statistic, mean_col in zip(STATISTICS, MEAN_COLUMNS)
        ),
    )


def team_means(games: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Average the six statistics per team and side, using one scan and one shuffle."""
    return average_box_scores(unpivot_box_scores(games, extra_keys), extra_keys)


def team_means_before_each_day(games: DataFrame) -> DataFrame:
    """Compute ``team_means`` over strictly earlier dates for each team, side and game date.

    Games are pre-aggregated by day, so the window holds one row per day even for the busiest team.
    """
    daily_totals = (
        unpivot_box_scores(games, [GAME_DATE])
        .groupBy(*TEAM_SIDE_KEY, GAME_DATE)
        .agg(
            F.count("*").alias("games"),
            *(F.sum(name).alias(name) for name in STATISTICS),
        )
    )
    prior_days_window = (
        Window.partitionBy(*TEAM_SIDE_KEY)
        .orderBy(GAME_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    game_count = F.sum("games").over(prior_days_window)
    return daily_totals.select(
        *TEAM_SIDE_KEY,
        GAME_DATE,
        F.zeroifnull(game_count).alias("games"),
        *(
            (F.sum(name).over(prior_days_window) / game_count).alias(mean_col)
            for name, mean_col in zip(STATISTICS, MEAN_COLUMNS)
        ),
    )


def are_sides_broadcastable(team_stats: DataFrame) -> bool:
    """Return whether a materialized table's home and away subsets can each be broadcast."""
    return all(
        is_broadcastable(team_stats.filter(F.col("side") == side.name))
        for side in SIDES
    )


def join_sides(
    games: DataFrame, team_stats: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join the home and away rows of ``team_stats``, keyed by team, side and ``extra_keys``."""
    for side in SIDES:
        side_stats = team_stats.filter(F.col("side") == side.name).drop("side")
        join_keys = {
            side.box_score_key: "team_id",
            **{name: name for name in extra_keys},
        }
        games = lookup_join(games, side_stats, join_keys, suffix=side.suffix)
    return games


def rename_means_and_add_diffs(
    games: DataFrame,
    output_names: MeanColumnNames,
    source_cols: Sequence[str] = MEAN_COLUMNS,
) -> DataFrame:
    """Rename both sides' ``source_cols`` to ``output_names`` and add their differences."""
    renames = {
        column + side.suffix: name
        for side, side_names in ((HOME, output_names.home), (AWAY, output_names.away))
        for column, name in zip(source_cols, side_names)
    }
    differences = zip(output_names.home, output_names.away, output_names.difference)
    return games.withColumnsRenamed(renames).selectExpr(
        "*", *(f"{home} - {away} AS {name}" for home, away, name in differences)
    )


def join_means(
    games: DataFrame,
    means: DataFrame,
    output_names: MeanColumnNames,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join both teams' ``means`` and add their differences, with nulls for an unmatched side."""
    return rename_means_and_add_diffs(
        join_sides(games, means, extra_keys), output_names
    )
