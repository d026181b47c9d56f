"""Tests for nearest-centroid assignment without computing full pairwise distances."""

import numpy as np

from tipoff.ml import clustering


def test_finds_nearest_centroid_with_large_offset_across_batches(monkeypatch):
    monkeypatch.setattr(clustering, "DISTANCES_PER_STEP", 1_000)
    monkeypatch.delattr(clustering, "squared_distances")
    rng = np.random.default_rng(0)
    points, centroids = (
        rng.normal(size=(num_rows, 4)) + [7.4e9, 0, 0, 0] for num_rows in (500, 90)
    )
    expected = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert clustering.nearest_cell(points, centroids).tolist() == expected.tolist()
    assert clustering.nearest_cell(points[:0], centroids).tolist() == []
