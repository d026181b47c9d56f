"""Approximate k-means clusters (cells) for partitioning models that grow with the training data."""

from __future__ import annotations

import numpy as np

from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.hashing import uniform

K_MEANS_PASSES = 4
SAMPLED_ROWS_PER_CELL = 256
DISTANCES_PER_STEP = 1 << 19
# Each partial aggregate covers every cell, so process many blocks at a time to amortise its cost.
BLOCKS_PER_STEP = 32


def k_means(
    blocks: CachedBlocks, cells: int, seed: int, columns: list[int] | slice
) -> np.ndarray:
    """Fit up to ``cells`` centroids on ``columns``, sampling rows by a hash of their keys.

    MLlib's ``KMeans`` fails when its initial centroids are all duplicates.
    """
    cells_per_row = cells / blocks.count

    def sample(block: Block, rows_per_cell: int) -> np.ndarray:
        return block.features[
            uniform(seed, block.keys) < rows_per_cell * cells_per_row
        ][:, columns]

    candidates = np.unique(blocks.total(lambda block: list(sample(block, 6))), axis=0)
    centroids = np.random.default_rng(seed).permutation(candidates)[:cells]
    for _ in range(K_MEANS_PASSES):
        sizes, sums = blocks.total(
            lambda block, prev=centroids: _sum_by_cell(
                sample(block, SAMPLED_ROWS_PER_CELL), prev
            ),
            BLOCKS_PER_STEP,
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def occupied_cells(
    blocks: CachedBlocks, cells: int, seed: int, columns: list[int] | slice
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``k_means`` and return the sorted centroids of non-empty cells and their row counts."""
    centroids = np.unique(k_means(blocks, cells, seed, columns), axis=0)

    def count_by_cell(block: Block) -> np.ndarray:
        cell_ids = nearest_cell(block.features[:, columns], centroids)
        return np.bincount(cell_ids, minlength=len(centroids))

    sizes = blocks.total(count_by_cell, BLOCKS_PER_STEP)
    return centroids[sizes > 0], sizes[sizes > 0]


def nearest_cell(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid.

    A point's norm is constant across centroids, so one matrix product is enough to rank them.
    """
    centre = centroids.mean(axis=0)
    centred = centroids - centre
    coefficients = np.vstack([-2 * centred.T, np.vecdot(centred, centred)])
    points = np.column_stack([points - centre, np.ones(len(points))])
    chunks = np.array_split(
        points, len(points) * len(centroids) // DISTANCES_PER_STEP + 1
    )
    return np.concatenate([(chunk @ coefficients).argmin(axis=1) for chunk in chunks])


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape ``(len(points), len(others))``."""
    centre = others.mean(axis=0)
    points, others = points - centre, others - centre
    norms = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1)
    return np.maximum(norms - 2 * points @ others.T, 0)


def _sum_by_cell(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cell_ids = nearest_cell(points, centroids)
    sums = np.zeros_like(centroids)
    np.add.at(sums, cell_ids, points)
    return np.bincount(cell_ids, minlength=len(centroids)), sums
