"""Test that game joins need only one shuffle by day, unless a day exceeds the task row limit."""

import re

import pytest

from tipoff.operators import partitioning
from tipoff.plans import features
from tipoff.plans.features import SourceTables, LeagueHistory, build_matched_games


@pytest.mark.parametrize(("rows_per_task", "shuffles"), [(250_000, 1), (0, 3)])
def test_box_scores_are_shuffled_once_unless_a_day_is_too_large(
    spark, league_dir, monkeypatch, capsys, rows_per_task, shuffles
):
    monkeypatch.setattr(partitioning, "MIN_DEALT_ROWS", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(partitioning, "task_count", lambda *_: 4)
    original_materialize = features.materialize
    sources = SourceTables.read(spark, league_dir)
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: df.explain("formatted") or original_materialize(df),
    )
    matched = LeagueHistory.of(sources).matched
    plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert len(re.findall(r"\) Exchange\nInput .*pts_home", plan)) == shuffles
    expected = build_matched_games(sources.games, sources.teams, sources.ranking)
    assert matched.sort("row_no").collect() == expected.sort("row_no").collect()


def test_bounded_tasks_scales_partitions_and_restores_config_on_error(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), partitioning.bounded_tasks(spark, 10**9):
        num_partitions = spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        assert int(num_partitions) >= 4_000
        assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) == 1 << 20
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_small_tables_are_not_repartitioned(spark):
    df = spark.range(10)
    with partitioning.kept_together(df, "id") as repartition:
        assert repartition(df) is df
