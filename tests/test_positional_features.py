"""Test that positional matching uses small partitions and sorts games only to join standings."""

from tests.compare import assert_matches_sql
from tipoff.operators import partitioning
from tipoff.plans import features
from tipoff.plans.features_sql import MATCHUP_FEATURES_BY_POSITION


def test_team_and_mean_lookups_avoid_sort_merge_joins(
    spark, league_dir, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    monkeypatch.setattr(partitioning, "MIN_DEALT_ROWS", 0)
    original_materialize = features.materialize
    plans = []
    advisory_sizes = set()

    def materialize_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        advisory_sizes.add(
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        )
        return original_materialize(df)

    monkeypatch.setattr(features, "materialize", materialize_spy)
    features_df = features.matchup_features_by_position(spark, league_dir)
    features_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert plans[0].count("SortMergeJoin") == 2 and advisory_sizes == {str(16 << 20)}
    assert_matches_sql(features_df, MATCHUP_FEATURES_BY_POSITION, league_dir, 1e-9)
