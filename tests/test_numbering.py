"""Test that row numbering within a few large groups stays distributed across tasks."""

from tipoff.operators.splits import assign_folds


def test_assign_folds_avoids_hash_partitioning_by_label(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    df = spark.range(40_000).selectExpr("id", "id % 2 AS label")
    assign_folds(df, "label", ["id"]).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
