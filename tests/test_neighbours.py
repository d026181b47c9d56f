import numpy as np
import pytest

from tests import brute_force
from tests.compare import run_sql
from tests.examples import (
    to_vector_dataframe,
    predict_probabilities,
    make_classification_data,
)
from tipoff.ml import neighbours
from tipoff.ml.catalog import Classifier
from tipoff.ml.neighbours import NearestNeighbours, NeighboursModel
from tipoff.ml.shard_search import Shard
from tipoff.plans.features import FEATURES
from tipoff.plans.holdout_sql import SPLIT_FEATURES


def clustered(rows, seed):
    x, y = make_classification_data(rows, 3, seed)
    return x + 30 * np.random.default_rng(seed).integers(0, 2, x.shape), y


def on_a_grid(rows, seed):
    """Generate integer grid points with many distance ties; a third of them are identical."""
    x, y = make_classification_data(rows, 3, seed)
    x[::3] = 1
    return x.round(), y


def far_from_zero(rows, seed):
    x, y = make_classification_data(rows, 3, seed)
    x[0] = -1e4
    return x + [7.4e9, 0, 0], y


@pytest.mark.parametrize("problem", [clustered, on_a_grid, far_from_zero])
def test_exact_search_matches_brute_force(spark, monkeypatch, problem):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 40)
    (x, y), (queries, _) = problem(600, 1), problem(150, 2)
    index = NearestNeighbours(idCol="row_no", rowsPerCell=30).fit(
        to_vector_dataframe(spark, x, y)
    )
    actual = index.exact_neighbours(
        to_vector_dataframe(spark, queries, y[:150])
    ).toPandas()
    actual = actual.sort_values(["id", "neighbour_rank"])
    ids, distances = zip(
        *(brute_force.nearest(x, np.arange(600), query) for query in queries)
    )
    assert actual.neighbour_id.tolist() == np.concatenate(ids).tolist()
    assert actual.neighbour_label.tolist() == y[np.concatenate(ids)].tolist()
    assert actual.distance.tolist() == pytest.approx(np.concatenate(distances))


def make_skewed_matchups(rows, seed):
    """Generate skewed matchups in which one team hosts a third of the games.

    The first two features are scaled team IDs, which determine the next twelve.
    """
    rng = np.random.default_rng(seed)
    team_features = np.random.default_rng(0).integers(-8, 9, size=(60, 6)) / 4
    home = rng.integers(60, size=rows)
    away = home // 3 * 3 + rng.integers(3, size=rows)
    home[::3] = 0
    game_features = rng.integers(3, size=(rows, 2)) / 2
    return (
        np.column_stack(
            [
                home / 64,
                away / 64,
                team_features[home],
                team_features[away],
                game_features,
            ]
        ),
        home % 2,
    )


@pytest.mark.parametrize("page_bytes", [1 << 26, 10_000])
def test_bounding_boxes_prune_shards_and_preserve_ties(spark, monkeypatch, page_bytes):
    monkeypatch.setattr(neighbours, "PAGE_BYTES", page_bytes)
    (x, y), (queries, labels) = make_skewed_matchups(2000, 1), make_skewed_matchups(
        300, 2
    )
    queries[:5, 2:] += 1
    original_search = NeighboursModel._search
    query_counts = []

    def search_spy(model, query_batch, route):
        query_counts.append(query_batch.count)
        return original_search(model, query_batch, route)

    monkeypatch.setattr(NeighboursModel, "_search", search_spy)
    estimator = NearestNeighbours(rowsPerCell=100, groupFeatures=[0, 1])
    index = estimator.fit(to_vector_dataframe(spark, x, y))
    actual = index.exact_neighbours(to_vector_dataframe(spark, queries, labels)).sort(
        "id", "neighbour_rank"
    )
    expected = [
        row for q in queries for row in brute_force.nearest(x, np.arange(2000), q)[0]
    ]
    assert actual.toPandas().neighbour_id.tolist() == expected
    assert len(index["cellSizes"]) > 15 and 0 < query_counts[1] < 2 * len(queries)


@pytest.mark.parametrize("labels", [[1], [1, 0, 1]])
def test_uses_all_training_rows_when_fewer_than_k(spark, labels):
    x, y = make_classification_data(10, 2)
    train = to_vector_dataframe(spark, x[: len(labels)], np.array(labels))
    model = NearestNeighbours(idCol="row_no").fit(train)
    queries = to_vector_dataframe(spark, x, y)
    assert predict_probabilities(model, queries) == pytest.approx(
        [np.mean(labels)] * 10
    )
    assert model.approximate_neighbours(queries, 0.9).count() == 10 * len(labels)


def test_approximate_search_recall_is_near_target_on_unclustered_data(spark):
    (x, y), (queries, _) = make_classification_data(
        4000, 12, 1
    ), make_classification_data(3000, 12, 2)
    index = NearestNeighbours(idCol="row_no", rowsPerCell=64).fit(
        to_vector_dataframe(spark, x, y)
    )
    actual = index.approximate_neighbours(
        to_vector_dataframe(spark, queries, y[:3000]), 0.95
    ).toPandas()
    kth_distances = np.array(
        [brute_force.nearest(x, np.arange(4000), query)[1][-1] for query in queries]
    )
    true_distances = np.linalg.norm(queries[actual.id] - x[actual.neighbour_id], axis=1)
    assert actual.groupby("id").neighbour_id.nunique().tolist() == [5] * 3000
    assert actual.distance.tolist() == pytest.approx(true_distances)
    assert 0.93 < (true_distances <= kth_distances[actual.id] + 1e-12).mean() < 1


@pytest.mark.parametrize("problem", [clustered, on_a_grid, far_from_zero])
@pytest.mark.parametrize("group_features", [[0], [0, 2]])
def test_grouping_preserves_neighbours_and_tie_breaking(problem, group_features):
    (x, _), (queries, _) = problem(600, 1), problem(150, 2)
    ids = np.random.default_rng(0).permutation(600)
    _, rows, _ = Shard(x, ids, 5, group_features).nearest(queries)
    assert rows.tolist() == [
        row for q in queries for row in brute_force.nearest(x, ids, q)[0]
    ]


@pytest.mark.parametrize("limit", [np.inf, 1e9])
def test_search_prunes_candidates_for_queries_outside_wide_feature_range(limit):
    rng = np.random.default_rng(0)
    ids = np.arange(4_000)
    x = np.column_stack([rng.integers(1_000, size=4_100), 3e10 + 50 * np.arange(4_100)])
    x = np.column_stack([x, rng.normal(size=4_100)])
    train = x[50:-50]
    queries = np.vstack([x[:50], x[-50:]])
    shard = Shard(train, ids, 5, [0])
    _, rows, _ = shard.nearest(queries, limit)
    assert rows.tolist() == [
        row for q in queries for row in brute_force.nearest(train, ids, q)[0]
    ]
    assert shard.compared < 0.05 * len(train) * len(queries)


def test_search_prunes_candidates_on_sample_games(sample_dir):
    games = run_sql(SPLIT_FEATURES, sample_dir).to_pandas()
    x = games[list(FEATURES)].to_numpy(float)
    is_train = (games.split_name == "train").to_numpy()
    x = brute_force.fit_standardiser(x[is_train])(x)
    ids = games.row_no.to_numpy()[is_train]
    train, queries = x[is_train], x[~is_train][::10]
    shard = Shard(train, ids, 5, Classifier("knn").estimator(FEATURES)["groupFeatures"])
    _, rows, _ = shard.nearest(queries)
    assert rows.tolist() == [
        row for q in queries for row in brute_force.nearest(train, ids, q)[0]
    ]
    assert shard.compared < 0.05 * len(train) * len(queries)


def run_single_and_multi_pass_search(spark, monkeypatch, bytes_per_pass, search):
    """Return the single-pass neighbours, the multi-pass neighbours and the pass count."""
    (x, y), (points, labels), release_calls = clustered(200, 1), clustered(50, 2), []
    index = NearestNeighbours(rowsPerCell=30).fit(to_vector_dataframe(spark, x, y))
    queries = to_vector_dataframe(spark, points, labels)
    single_pass = sorted(search(index, queries).collect())
    monkeypatch.setattr(neighbours, "WAVE_BYTES", bytes_per_pass)
    monkeypatch.setattr(neighbours, "release_shuffles", release_calls.append)
    return single_pass, sorted(search(index, queries).collect()), len(release_calls)


def test_multi_pass_approximate_search_matches_single_pass(spark, monkeypatch):
    monkeypatch.setattr(NeighboursModel, "_probes_needed", lambda *_: 2)
    single_pass, multi_pass, num_passes = run_single_and_multi_pass_search(
        spark,
        monkeypatch,
        3_000,
        lambda index, df: index.approximate_neighbours(df, 0.9),
    )
    assert multi_pass == single_pass and len(single_pass) == 250 and num_passes == 2


def test_multi_pass_exact_search_matches_single_pass(spark, monkeypatch):
    search = NeighboursModel.exact_neighbours
    single_pass, multi_pass, num_passes = run_single_and_multi_pass_search(
        spark, monkeypatch, 4_000, search
    )
    assert multi_pass == single_pass and len(single_pass) == 250 and num_passes == 2
