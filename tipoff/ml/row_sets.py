"""Subsets of cached rows, so that one pass can serve many overlapping training sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.shards import Shards
from tipoff.ml.stages import require_labels
from tipoff.operators.splits import NUM_FOLDS

RowSet = Callable[[Block], np.ndarray]


class TrainingProblem(NamedTuple):
    """The training rows and feature columns for one of several models trained in shared passes."""

    rows: RowSet
    columns: Sequence[int]


def all_rows(block: Block) -> np.ndarray:
    """Return a mask that selects every row."""
    return np.ones(len(block.keys), bool)


def keys_equal(key: int) -> RowSet:
    """Return a row set that selects rows whose key equals ``key``."""
    return lambda block: block.keys == key


def keys_below(key: int) -> RowSet:
    """Return a row set that selects rows whose key is less than ``key``."""
    return lambda block: block.keys < key


def members(block: Block, row_sets: Sequence[RowSet]) -> Iterator[tuple[int, Block]]:
    """Yield the index and matching rows of each row set that has rows in ``block``."""
    for index, row_set in enumerate(row_sets):
        mask = row_set(block)
        if mask.any():
            yield index, block if mask.all() else block.take(mask)


@dataclass(frozen=True)
class StratifiedRowSet:
    """A row set that can be split recursively into stratified folds for nested cross-validation.

    Keys must be the ``label_ordinal`` from ``assign_folds``, which uses the same fold assignment.
    ``cuts`` lists the splits so far, each as a fold index and a flag that is true to select the
    fold and false to select its complement.
    """

    label_counts: tuple[int, int]
    cuts: tuple[tuple[int, bool], ...] = ()

    @classmethod
    def of(cls, blocks: CachedBlocks | Shards) -> StratifiedRowSet:
        """Create a row set containing all rows of ``blocks``."""
        return cls(blocks.label_counts)

    def folds(self) -> list[StratifiedRowSet]:
        """Return the validation row set for each fold."""
        return self._cut(inside=True)

    def remainders(self) -> list[StratifiedRowSet]:
        """Return the training row set for each fold, made up of all the other folds."""
        return self._cut(inside=False)

    def __call__(self, block: Block) -> np.ndarray:
        return self._follow_cuts(block.keys, np.take(self.label_counts, block.labels))[
            0
        ]

    def _cut(self, inside: bool) -> list[StratifiedRowSet]:
        _, counts = self._follow_cuts(
            np.zeros(2, np.int64), np.array(self.label_counts)
        )
        require_labels(counts, NUM_FOLDS, "Cross-validation")
        return [
            replace(self, cuts=(*self.cuts, (fold, inside)))
            for fold in range(NUM_FOLDS)
        ]

    def _follow_cuts(
        self, rank: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the splits and return the row mask and the remaining count for each row's label."""
        mask = np.ones(len(rank), bool)
        for fold, inside in self.cuts:
            start, stop = (
                -(-boundary * count // NUM_FOLDS) for boundary in (fold, fold + 1)
            )
            mask &= ((start <= rank) & (rank < stop)) == inside
            fold_size = stop - start
            if inside:
                rank, count = rank - start, fold_size
            else:
                rank, count = (
                    np.where(rank < start, rank, rank - fold_size),
                    count - fold_size,
                )
        return mask, count
