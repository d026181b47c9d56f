import tracemalloc

import numpy as np
import pytest

from tests import brute_force
from tests.examples import (
    to_vector_dataframe,
    predict_probabilities,
    make_classification_data,
)
from tipoff.ml import nu_svm
from tipoff.ml.kernel_svm import FourierMap, KernelSVC
from tipoff.ml.nu_svm import NuSVC
from tipoff.ml.stages import LabelError
from tipoff.plans.classifiers import clf_nu_svc
from tipoff.sources.outputs import current_paths


def make_ring_data(num_rows):
    """Generate 2D points labelled by radius, so the classes are not linearly separable."""
    x = np.random.default_rng(0).normal(size=(num_rows, 2))
    return x, (np.linalg.norm(x, axis=1) < 1.2).astype(int)


def test_fourier_features_approximate_rbf_kernel():
    x, _ = make_ring_data(20)
    features = FourierMap(np.zeros(2), components=20_000, gamma=0.3, seed=0)(x)
    kernel = np.exp(-0.3 * ((x[:, None] - x) ** 2).sum(axis=2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


@pytest.mark.parametrize("spread", [0, 1, 1_000])
def test_margins_keep_double_precision_with_bounded_memory(spread):
    x = spread * make_ring_data(1_001)[0]
    weights = np.random.default_rng(0).normal(size=2_049)
    feature_map = FourierMap(np.zeros(2), components=2_048, gamma=0.5, seed=0)
    angles = x @ feature_map.frequencies + feature_map.phases
    tracemalloc.start()
    actual, (_, peak_bytes) = (
        feature_map.margins(x, weights),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    expected = np.cos(angles) @ weights[:-1] / 32 + weights[-1]
    assert actual == pytest.approx(expected, rel=0, abs=2e-14 * (1 + spread))
    assert peak_bytes < angles.nbytes / 4


@pytest.mark.parametrize("machine", [KernelSVC, NuSVC])
def test_learns_nonlinear_boundary_with_calibrated_probabilities(spark, machine):
    x, y = make_ring_data(900)
    train_df = to_vector_dataframe(spark, x[:600], y[:600])
    model = machine().fit(train_df)
    test_probabilities = predict_probabilities(
        model, to_vector_dataframe(spark, x[600:], y[600:])
    )
    assert brute_force.auc(test_probabilities, y[600:]) > 0.98
    assert test_probabilities.mean() == pytest.approx(y[600:].mean(), abs=0.03)
    assert model["gamma"] == pytest.approx(1 / (2 * x[:600].var()))
    if machine is NuSVC:
        assert_nu_bounds(model, margins(model, train_df), y[:600], 0.5)


def margins(model, df):
    return np.array([margin for _, margin in sorted(model.margins(df).collect())])


def assert_nu_bounds(model, train_margins, y, nu):
    """Assert the fitted model's training margins satisfy the nu bounds and match its reported shares."""
    margin_excess = train_margins * (2 * y - 1) - 1
    inside_share = np.mean(margin_excess < -1e-3)
    on_margin_share = np.mean(np.abs(margin_excess) <= 1e-3)
    assert inside_share - 0.01 <= nu <= inside_share + on_margin_share + 0.01
    assert (model["insideShare"], model["onMarginShare"]) == pytest.approx(
        (inside_share, on_margin_share)
    )


def test_rejects_nu_above_twice_minority_class_fraction(spark):
    x, _ = make_ring_data(100)
    with pytest.raises(LabelError, match="exceeds twice"):
        NuSVC().fit(to_vector_dataframe(spark, x, (np.arange(100) < 24).astype(int)))


def test_matches_exact_nu_svc_when_all_rows_are_landmarks(spark):
    x, y = make_classification_data(90, 6)
    df = to_vector_dataframe(spark, x, y)
    actual = margins(NuSVC(nu=0.6).fit(df), df)
    assert actual == pytest.approx(brute_force.nu_svc_margins(x, y, 0.6), abs=2e-3)


def test_nu_bounds_hold_on_noise_with_few_landmarks_and_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(nu_svm, "MAX_CELLS", 5)
    (x, _), y = make_classification_data(6000, 20), np.arange(6000) % 2
    x[::4] = x[0]
    df = to_vector_dataframe(spark, x, y)
    model = NuSVC(nu=0.3, landmarks=8).fit(df)
    assert_nu_bounds(model, margins(model, df), y, 0.3)
    assert model.table.count() > 15


def test_half_of_training_games_lie_on_or_inside_margin(spark, sample_dir, folder):
    scores = clf_nu_svc(spark, sample_dir, folder.path).toPandas()
    shares = spark.read.csv(
        current_paths(folder / "margin_shares"), header=True
    ).first()
    assert float(shares.inside_margin) - 0.01 <= 0.5 <= sum(map(float, shares)) + 0.01
    assert (
        brute_force.auc(scores.probability.to_numpy(), scores.home_team_wins.to_numpy())
        >= 0.63
    )


def test_unattainable_nu_is_logged(spark, caplog):
    df = to_vector_dataframe(spark, np.arange(600)[:, None] % 3, np.arange(600) % 2)
    model = NuSVC(nu=0.2).fit(df)
    assert "No margin meets nu = 0.2" in caplog.text
    assert predict_probabilities(model, df) == pytest.approx([0.5] * 600, abs=0.01)
