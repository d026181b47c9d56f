"""Test that physical plans avoid single-partition stages and split skewed keys."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tipoff.jobs import JOBS
from tipoff.operators.joins import lookup_join
from tipoff.operators.ordering import number_rows
from tipoff.plans.loads import clean_standings
from tipoff.sources.inputs import read_input

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Capture intermediate DataFrames written to Parquet, as the result's plan omits theirs."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcasts and lowering AQE skew thresholds."""
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")


@pytest.mark.parametrize(
    "job",
    [
        "matchup_features",
        "standings_by_position",
        "point_in_time_means",
        "stratified_folds",
        "ingest_game_csv",
        "upsert_game_results",
        "roc_curve",
        "roc_auc",
        "fold_auc_summary",
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, league_dir, written, job
):
    for df in [JOBS[job](spark, league_dir), *written]:
        assert not [
            pattern
            for pattern in UNSCALABLE_PLAN_PATTERNS
            if pattern in get_executed_plan(df)
        ]


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, as_if_large):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS team"
    )
    joined = lookup_join(facts, facts.groupBy("team").count(), ["team"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined)


def test_team_means_join_handles_visitor_skew(spark, sample_dir, as_if_large):
    features = JOBS["matchup_features"](spark, sample_dir)
    features.toArrow()
    final_plan = get_executed_plan(features).partition("Initial Plan")[0]
    assert len(re.findall(r"Join\(skew=true\)", final_plan)) == 2


def test_row_numbering_splits_skewed_group_across_partitions(
    spark, many_partitions, written
):
    df = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS team")
    number_rows(df, ["id"], within=["team"])
    partition_sizes = written[0].groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in partition_sizes.collect()) < 10_000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, league_dir):
    standings = clean_standings(read_input(spark, league_dir, "ranking"))
    assert re.search(r"PushedFilters: \[IsNotNull", get_executed_plan(standings))
    calendar = JOBS["calendar_features"](spark, league_dir)
    assert "ReadSchema: struct<row_no:bigint,game_date_est:int>" in get_executed_plan(
        calendar
    )


@pytest.mark.parametrize("job", ["scaled_feature_matrix", "clf_linear_discriminant"])
def test_codegen_methods_stay_within_jit_size_limit(
    spark, league_dir, configure, written, capsys, job
):
    configure("spark.sql.adaptive.enabled", False)
    for df in [JOBS[job](spark, league_dir), *written]:
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
