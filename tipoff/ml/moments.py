"""Means and scatter matrices per row set and label, computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tipoff.ml.blocks import Block, CachedBlocks, BlockScan
from tipoff.ml.row_sets import RowSet, members
from tipoff.ml.stages import require_labels


@dataclass(frozen=True)
class Scaling:
    """Maps features to ``(features - mean) * factor``. A factor of 0 masks out a feature."""

    mean: np.ndarray
    factor: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) * self.factor

    def only(self, columns: Sequence[int]) -> Scaling:
        """Return a copy of this scaling that masks out all features except ``columns``."""
        return Scaling(
            self.mean, self.factor * np.isin(np.arange(len(self.factor)), columns)
        )


@dataclass(frozen=True)
class Moments:
    """Count, mean and centred scatter matrix of a set of rows; ``+`` merges two sets.

    Sums are centred on the mean (Chan, Golub and LeVeque, 1979), which is stored as an ``offset``
    from one of the rows. This preserves precision for large values, such as ids in the billions,
    and gives constant features a scatter of exactly zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> Moments:
        """Compute the moments of a non-empty feature matrix."""
        origin = features[0].copy()
        offset = (features - origin).mean(axis=0)
        centred = features - origin - offset
        return cls(len(features), origin, offset, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = self.gap_to(other)
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        offset = self.offset + delta * (other.count / count)
        return Moments(
            count, self.origin, offset, self.scatter + other.scatter + between_scatter
        )

    def gap_to(self, other: Moments) -> np.ndarray:
        """Return the difference in means, ``other.mean - self.mean``."""
        return (other.origin - self.origin) + (other.offset - self.offset)

    @property
    def mean(self) -> np.ndarray:
        """The mean of each feature."""
        return self.origin + self.offset

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation of each feature."""
        return np.sqrt(np.diag(self.scatter) / max(self.count - 1, 1))

    def scaling(self, standardise: bool = True) -> Scaling:
        """Build a scaling that centres, masks constant features and optionally standardises."""
        has_variance = self.deviation > 0
        return Scaling(
            self.mean,
            has_variance / np.where(has_variance & standardise, self.deviation, 1),
        )

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either feature is constant."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)


@dataclass(frozen=True)
class ClassMoments:
    """Moments of the negative (label 0) and positive (label 1) classes of a training set."""

    negative: Moments
    positive: Moments

    @property
    def overall(self) -> Moments:
        """The combined moments of both classes."""
        return self.negative + self.positive


def class_moments(
    blocks: CachedBlocks | BlockScan | Block, row_sets: Sequence[RowSet]
) -> list[ClassMoments]:
    """Compute per-class moments for each row set. Raises ``LabelError`` if any lacks a class."""

    def compute_block_moments(block: Block) -> dict[tuple[int, int], Moments]:
        return {
            (index, int(label)): Moments.of(subset.features[subset.labels == label])
            for index, subset in members(block, row_sets)
            for label in np.unique(subset.labels)
        }

    totals = blocks.total(compute_block_moments) or {}
    class_pairs = [
        (totals.get((index, 0)), totals.get((index, 1)))
        for index in range(len(row_sets))
    ]
    for pair in class_pairs:
        require_labels([moments.count if moments else 0 for moments in pair])
    return [ClassMoments(*pair) for pair in class_pairs]
