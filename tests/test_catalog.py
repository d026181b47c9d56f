import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.examples import (
    to_dataframe,
    to_vector_dataframe,
    predict_probabilities,
    feature_names,
    make_classification_data,
)
from tipoff.ml.blocks import Block
from tipoff.ml.catalog import (
    CLASSIFIER_NAMES,
    Classifier,
    feature_importances,
    model_features,
    predict_or_null,
)
from tipoff.ml.hashing import uniform
from tipoff.ml.perceptron import Perceptron, loss_and_gradients
from tipoff.ml.stages import LabelError
from tipoff.sources.outputs import load_model, save_model

REPRESENTATIVE_MODELS = (
    "bagging mlp knn adaboost logistic_cv nu_svc svc boosted_trees".split()
)


@pytest.mark.parametrize("name", REPRESENTATIVE_MODELS)
def test_reloaded_model_matches_original_and_predicts_null_for_null_features(
    spark, folder, name
):
    x, y = make_classification_data(120, 3)
    df = to_dataframe(spark, x, y)
    model = Classifier(name).fit(df, feature_names(x))
    save_model(model, folder)
    reloaded = load_model(folder)
    assert model_features(reloaded) == feature_names(x)
    assert feature_importances(reloaded) == pytest.approx(feature_importances(model))

    scoring_df = df.withColumn("f2", F.when(F.col("row_no") > 0, F.col("f2"))).drop(
        "row_no"
    )
    null_row, *scored_rows = sorted(
        predict_or_null(reloaded, scoring_df, ["ordinal"]).collect()
    )
    assert null_row == (0, None)
    assert [prob for _, prob in scored_rows] == pytest.approx(
        predict_probabilities(model, df)[1:], abs=1e-12
    )
    assert predict_or_null(reloaded, scoring_df.limit(0), ["ordinal"]).count() == 0


@pytest.mark.parametrize("name", CLASSIFIER_NAMES)
def test_single_class_training_data_raises_except_for_knn(spark, name):
    x, _ = make_classification_data(20, 2)
    df = to_dataframe(spark, x, np.ones(20, int))
    if name == "knn":
        assert (
            predict_probabilities(
                Classifier(name).fit(df, feature_names(x)), df
            ).tolist()
            == [1] * 20
        )
    else:
        with pytest.raises(LabelError):
            Classifier(name).fit(df, feature_names(x))


@pytest.mark.parametrize(
    ("name", "settings", "tolerance"),
    [
        ("decision_tree", {}, 0),
        ("boosted_trees", {"maxIter": 12}, 0),
        ("adaboost", {}, 1e-9),
        ("mlp", {}, 1e-9),
        ("svc", {}, 1e-4),
    ],
)
def test_models_are_independent_of_partitioning(spark, name, settings, tolerance):
    x, y = make_classification_data(12_000, 3)
    pipeline = Classifier(name).pipeline(feature_names(x))
    overrides = {
        pipeline.getStages()[-1].getParam(key): value for key, value in settings.items()
    }

    def fit_predict(num_partitions):
        df = to_dataframe(spark, x, y, num_partitions)
        return predict_probabilities(pipeline.fit(df, overrides), df)

    assert np.ptp([fit_predict(2), fit_predict(7)], axis=0).max() <= tolerance


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    block = Block(*make_classification_data(30, 3), keys=None)
    weights = [rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1)]
    for index, array in enumerate(weights):
        base_loss, *gradients = loss_and_gradients(weights, block)
        array.flat[-1] += 1e-7
        numerical_gradient = (loss_and_gradients(weights, block)[0] - base_loss) / 1e-7
        assert numerical_gradient == pytest.approx(gradients[index].flat[-1], rel=1e-4)


def test_mlp_matches_reference_mini_batch_adam_averaged_over_two_shards(spark):
    (x, y), ids = make_classification_data(500, 3), np.arange(500)
    df = to_vector_dataframe(spark, x, y)
    mlp = Perceptron(hiddenUnits=4, batchSize=100, stepSize=0.02)
    initial_weights, fitted_weights = (
        mlp.fit(df, {mlp.maxIter: n})["weights"] for n in (0, 3)
    )
    state = np.concatenate(initial_weights, axis=None), 0, 0, 0
    for epoch in range(3):
        weighted_states = []
        for shard in (ids[uniform(ids) < 0.5], ids[uniform(ids) >= 0.5]):
            weights, m, v, steps = state
            shuffled = shard[uniform(0, epoch, shard).argsort()]
            for batch in np.array_split(shuffled, -(-len(shard) // 100)):
                layers = [weights[:12].reshape(3, 4), *np.split(weights[12:], [4, 8])]
                _, *gradients = loss_and_gradients(
                    layers, Block(x[batch], y[batch], batch)
                )
                gradient, steps = (
                    np.concatenate(gradients, axis=None) / len(batch),
                    steps + 1,
                )
                m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
                weights = weights - 0.02 * m / (1 - 0.9**steps) / np.sqrt(
                    v / (1 - 0.999**steps)
                )
            weighted_states.append(
                [len(shard) / 500 * value for value in (weights, m, v, steps)]
            )
        state = list(map(sum, zip(*weighted_states)))
    assert np.concatenate(fitted_weights, axis=None) == pytest.approx(
        state[0], abs=1e-4
    )


def test_rejects_unknown_classifier_name():
    with pytest.raises(ValueError, match="Unknown classifier"):
        Classifier("oracle")
