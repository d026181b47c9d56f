"""Tests for computing fold boundaries without shuffling the full rows."""

from tests.examples import to_vector_dataframe, make_classification_data
from tipoff.ml.logistic import TunedLogistic
from tipoff.operators import ordering
from tipoff.operators.splits import assign_folds, fold_start


def test_fold_start_returns_first_ordinal_of_each_fold(spark):
    df = spark.range(41).selectExpr(
        "nullif(id * 7 % 41 - 9, 3) AS place", "int(id < 5) AS label"
    )
    df = df.withColumn("start", fold_start(df, "label", "place"))
    folds = assign_folds(df, "label", ["place"]).toPandas()
    expected = folds.groupby(["label", "fold"]).label_ordinal.transform("min")
    assert folds.start.tolist() == expected.tolist()


def test_tuning_excludes_features_column_from_sort(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    TunedLogistic(orderCol="ordinal", strengths=[1.0]).fit(
        to_vector_dataframe(spark, *make_classification_data(60, 2))
    )
    assert materialized_dfs and not any(
        "features" in df.columns for df in materialized_dfs
    )
