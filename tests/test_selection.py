import numpy as np
import pytest
from tests.examples import to_dataframe, feature_names, make_classification_data
from tipoff.functions.arrays import feature_array
from tipoff.ml import perceptron
from tipoff.ml.blocks import CachedBlocks
from tipoff.ml.perceptron import Perceptron, training_groups
from tipoff.operators.splits import assign_folds
from tipoff.schemas import LABEL


def make_fold_dataframe(spark, x, y):
    return assign_folds(to_dataframe(spark, x, y), LABEL, ["ordinal"])


def test_early_stopping_is_independent_for_networks_trained_together(
    spark, monkeypatch
):
    monkeypatch.setattr(perceptron, "PATIENCE", 1)
    x, _ = make_classification_data(400, 2)
    df = to_dataframe(
        spark, (x - x.mean(axis=0)) / x.std(axis=0), (x[:, 1] > 0).astype(int)
    )
    estimator = Perceptron(maxIter=12, batchSize=20, stepSize=0.005, tol=0.04)
    with CachedBlocks(df, feature_array(feature_names(x)), LABEL, "row_no") as blocks:
        with training_groups(blocks) as groups:
            noise_fit, signal_fit = joint_fits = estimator.train(groups, [[0], [1]])
            separate_fits = [
                estimator.train(groups, [subset])[0] for subset in ([0], [1])
            ]
    assert len(noise_fit.losses) < len(signal_fit.losses) < 12
    for joint, separate in zip(joint_fits, separate_fits):
        assert joint.losses == separate.losses and (joint.state == separate.state).all()
