"""Data quality reports on the source tables, including how many games are dropped."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.missing import is_complete, is_missing
from tipoff.plans.features import SourceTables, build_game_features
from tipoff.plans.game_context import join_both_teams, games_with_standings
from tipoff.plans.holdout import filter_usable_rows
from tipoff.plans.loads import clean_standings, clean_teams
from tipoff.schemas import GAME_COLUMNS, GAME_DATE, GAME_SCHEMA, LABEL, ROW_NO, SIDES
from tipoff.sources.inputs import read_input


def count_missing(df: DataFrame) -> DataFrame:
    """Count, per column, the rows where it is missing and where it is the only missing value."""
    columns = df.columns
    flags = df.select(*(is_missing(field).cast("int") for field in df.schema)).toDF(
        *columns
    )
    flags = flags.withColumn("_missing", reduce(add, map(F.col, columns)))
    count_exprs = (
        f"struct('{name}' AS column_name, count(*) AS total_rows, "
        f"count_if(`{name}` = 1) AS missing_rows, "
        f"count_if(`{name}` = 1 AND _missing = 1) AS sole_missing_rows)"
        for name in columns
    )
    return flags.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        F.inline("counts")
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the four source tables cause rows to be dropped as incomplete."""
    reports = (
        count_missing(read_input(spark, data_dir, table).drop(ROW_NO)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("games", "games_recent", "teams", "ranking")
    )
    return reduce(DataFrame.unionByName, reports)


def repeated_games_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate game ids; multiple versions mean conflicting rows, not just exact copies."""
    versions = (
        read_input(spark, data_dir, "games")
        .filter(F.col("game_id").isNotNull())
        .groupBy(*GAME_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(ROW_NO).alias("low"),
            F.max(ROW_NO).alias("high"),
        )
    )
    return (
        versions.groupBy("game_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("low").alias("first_row_no"),
            F.max("high").alias("last_row_no"),
            (~F.min(LABEL).eqNullSafe(F.max(LABEL))).alias("label_conflict"),
        )
        .filter(F.col("row_count") > 1)
    )


def _violation_conditions() -> dict[str, Column]:
    """Return each violation's condition, which is null (not reported) if an input is missing."""
    home_points, away_points = (
        F.nanvl(f"pts_{side.name}", F.lit(None)) for side in SIDES
    )
    return {
        "home_unknown": F.expr(
            "home_team_id IS NOT NULL AND complete_hometeam IS NULL"
        ),
        "visitor_unknown": F.expr(
            "visitor_team_id IS NOT NULL AND complete_awayteam IS NULL"
        ),
        "home_incomplete": F.expr("NOT complete_hometeam"),
        "visitor_incomplete": F.expr("NOT complete_awayteam"),
        "home_copy_differs": F.expr("team_id_home != home_team_id"),
        "visitor_copy_differs": F.expr("team_id_away != visitor_team_id"),
        "same_team": F.expr("home_team_id = visitor_team_id"),
        "label_differs": F.col(LABEL) != (home_points > away_points).cast("int"),
    }


def game_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw game's team keys and label, returning one row per violation."""
    teams = read_input(spark, data_dir, "teams")
    team_lookup = teams.select("team_id", is_complete(teams.schema).alias("complete"))
    violations = F.array(
        *(
            F.when(condition, name)
            for name, condition in _violation_conditions().items()
        )
    )
    return (
        join_both_teams(read_input(spark, data_dir, "games"), team_lookup)
        .select(ROW_NO, "game_id", F.explode(violations).alias("fault"))
        .filter(F.col("fault").isNotNull())
    )


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games remaining per season after each step from raw input to training table."""
    sources = SourceTables.read(spark, data_dir)
    first_standings_dates = (
        clean_standings(sources.ranking)
        .groupBy("team_id")
        .agg(F.min("standingsdate").alias("first_ranked"))
    )
    teams = clean_teams(sources.teams).select("team_id", F.lit(True).alias("known"))
    versions = join_both_teams(
        sources.games.groupBy(*GAME_COLUMNS).agg(F.count("*").alias("copies")),
        teams.join(first_standings_dates, "team_id", "left"),
    )
    row_is_complete = is_complete(GAME_SCHEMA)
    step_conditions = {
        "distinct_rows": row_is_complete,
        "with_teams": F.col("known_hometeam") & F.col("known_awayteam"),
        "with_home_standings": F.col("first_ranked_hometeam") < F.col(GAME_DATE),
        "with_both_standings": F.col("first_ranked_awayteam") < F.col(GAME_DATE),
    }
    cumulative_conditions = zip(
        step_conditions, accumulate(step_conditions.values(), and_)
    )
    funnel = versions.groupBy("season").agg(
        F.sum("copies").alias("read_rows"),
        F.sum(F.when(row_is_complete, F.col("copies")).otherwise(0)).alias(
            "complete_rows"
        ),
        *(
            F.count_if(condition).alias(step)
            for step, condition in cumulative_conditions
        ),
    )
    usable_counts = (
        filter_usable_rows(build_game_features(sources)).groupBy("season").count()
    )
    return funnel.join(usable_counts, "season", "left").select(
        *funnel.columns, F.zeroifnull("count").alias("usable_rows")
    )


def standings_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age in days of the standings joined to games, per season and side."""
    games = games_with_standings(
        read_input(spark, data_dir, "games"), read_input(spark, data_dir, "ranking")
    )
    game_date = F.col(GAME_DATE).cast("bigint")
    ages = games.select(
        "season",
        *((game_date - F.col(f"standingsdate{s.suffix}")).alias(s.name) for s in SIDES),
    )
    return (
        ages.unpivot("season", [side.name for side in SIDES], "side", "age")
        .groupBy("season", "side")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("age").isNull()).alias("unmatched"),
            F.avg("age").alias("mean_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )
