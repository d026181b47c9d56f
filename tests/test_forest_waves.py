"""Tests for training and scoring large forests in batches of trees."""

import time
from pathlib import Path

import numpy as np
import pytest

from tests.examples import (
    to_vector_dataframe,
    predict_probabilities,
    make_classification_data,
)
from tipoff.ml import forest
from tipoff.ml.binning import BINS, pack_bins, unpack_bins
from tipoff.ml.forest import Forest
from tipoff.sources.scratch import materialize, release_shuffles


def test_shuffle_size_limit_batches_trees_without_changing_predictions(
    spark, monkeypatch
):
    df = to_vector_dataframe(spark, *make_classification_data(200, 3))
    estimator = Forest(numTrees=3, bootstrap=True)
    expected = predict_probabilities(estimator.fit(df), df).tolist()
    monkeypatch.setattr(forest, "WAVE_BYTES", 5_000)
    model = estimator.fit(df)
    assert (
        model["groveSizes"] == [2, 1]
        and predict_probabilities(model, df).tolist() == expected
    )


def test_shuffle_files_can_be_released_after_materialization(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    materialized_df = materialize(spark.range(100).repartition(3))
    release_shuffles(spark)
    deadline = time.monotonic() + 60
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before and materialized_df.count() == 100


@pytest.mark.parametrize("width", [1, 5, 60])
def test_pack_and_unpack_bins_round_trip(width):
    bins = np.random.default_rng(0).integers(BINS, size=(500, width), dtype=np.uint8)
    assert unpack_bins(pack_bins(bins), width).tolist() == bins.tolist()
