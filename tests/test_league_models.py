"""Tests for deferring features such as means until games have been shuffled by league."""

import pytest

from tests.examples import to_dataframe, make_classification_data
from tipoff.ml.group_models import auc_per_group
from tipoff.operators.splits import ordered_train_test_split
from tipoff.schemas import LABEL


@pytest.mark.parametrize("rows_per_task", [10**6, 1])
def test_deferred_and_precomputed_features_give_same_auc(spark, rows_per_task):
    def add_product_feature(input_df):
        return input_df.selectExpr("*", "f0 * f1 AS product")

    df = to_dataframe(spark, *make_classification_data(300, 2)).selectExpr(
        "*", "row_no % 2 AS league"
    )
    split_df = ordered_train_test_split(df, ["row_no"], within=["league"])
    common_args = "league", ["f0", "product", "f1"], LABEL, rows_per_task
    expected = (
        auc_per_group(add_product_feature(split_df), *common_args)
        .sort("league")
        .collect()
    )
    actual = (
        auc_per_group(split_df, *common_args, add_product_feature)
        .sort("league")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]
