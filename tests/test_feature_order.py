"""Tests that games get the same features whether means are joined before or after sorting."""

import pandas as pd
import pytest

from tipoff.operators import broadcasts, ordering
from tipoff.plans.features import HISTORY_MEAN_NAMES, RECENT_MEAN_NAMES
from tipoff.plans.holdout import split_features

MEAN_COLUMNS = {*HISTORY_MEAN_NAMES.columns, *RECENT_MEAN_NAMES.columns}


@pytest.fixture
def sorted_columns(monkeypatch):
    """Record the columns that are sorted and materialized to assign row numbers."""
    column_names = set()
    original_materialize = ordering.materialize

    def materialize_spy(df):
        column_names.update(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    return column_names


@pytest.mark.parametrize("few_teams", [True, False])
def test_sort_includes_mean_columns_only_when_too_large_to_broadcast(
    spark, league_dir, league_split, monkeypatch, sorted_columns, few_teams
):
    if not few_teams:
        monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 100)
    actual = (
        split_features(spark, league_dir)
        .toPandas()
        .sort_values("ordinal", ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        actual, league_split[actual.columns], check_dtype=False, rtol=1e-12
    )
    assert sorted_columns & MEAN_COLUMNS == (set() if few_teams else MEAN_COLUMNS)
