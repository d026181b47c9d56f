"""An index for finding near-duplicates of benchmark items inside longer texts.

Each text is split into non-overlapping windows, sized so that at least one falls entirely within
any copy of an item's *core*, its longest span that few other items share. Cores are indexed by
sliding windows at every offset. A CGK key collision between a text window and a core window gives a
candidate position, and the item-sized span at that position is verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tipoff.llm.batches import ragged_range
from tipoff.llm.cgk import Walk, bounded_distance

# Longer windows contain so many edits that their keys would rarely match.
MAX_WINDOW = 32
# If the target recall requires more walks than this, an exact search is cheaper.
MAX_WALKS = 256
CALIBRATION_COPIES = 1000
# Candidates whose start offsets fall in the same bucket of this many bytes are verified together.
START_RUN_BYTES = 256

Windows = tuple[np.ndarray, np.ndarray, np.ndarray]


class Item(NamedTuple):
    """A normalised item with its maximum edit distance and the offsets of its core."""

    body: bytes
    edits: int
    core_start: int
    core_end: int


@dataclass(frozen=True)
class Scheme:
    """The windowing and hashing scheme for one kind of item and the texts searched for it.

    An *exact* scheme splits whole items into more non-overlapping windows than their allowed edits,
    so every copy contains at least one unchanged window. It searches for those windows at every
    offset, or only at spaces if ``at_words`` is set.
    """

    window: int
    walks: tuple[Walk, ...]
    is_exact: bool = False
    at_words: bool = False

    @classmethod
    def exact(
        cls, window: int, rng: np.random.Generator, at_words: bool = False
    ) -> Scheme:
        """Create a scheme with no false negatives."""
        return cls(window, (Walk.straight(window, rng),), True, at_words)

    @classmethod
    def calibrated(
        cls,
        window: int,
        items: Sequence[Item],
        target_recall: float,
        rng: np.random.Generator,
    ) -> Scheme | None:
        """Add walks until recall on synthetic copies reaches ``target_recall``.

        Requires a margin of two standard errors, and returns None if that needs too many walks.
        The copies have the maximum allowed edits, at random positions. Recall is higher for copies
        with fewer edits, and exact copies are always found.
        """
        scheme = cls(window, ())
        source_ids = rng.integers(len(items), size=CALIBRATION_COPIES)
        windows, item_ids, _ = scheme.item_windows(items)
        copies = [
            _make_calibration_copy(items[source_id], window, rng)
            for source_id in source_ids
        ]
        copy_windows, copy_ids, _ = scheme.text_windows(copies)
        found = np.zeros(len(copies), bool)
        margin = 2 * math.sqrt(target_recall * (1 - target_recall) / len(copies))
        while found.mean() < target_recall + margin or target_recall == 1:
            if len(scheme.walks) == MAX_WALKS or target_recall + margin >= 1:
                return None
            scheme = replace(scheme, walks=(*scheme.walks, Walk.random(window, rng)))
            hits, entries = _WalkIndex(scheme.walks[-1], windows).collisions(
                copy_windows
            )
            found[copy_ids[hits][item_ids[entries] == source_ids[copy_ids[hits]]]] = (
                True
            )
        return scheme

    def text_windows(self, texts: Sequence[bytes]) -> Windows:
        """Extract windows from the texts being searched. See ``extract_windows``."""
        return extract_windows(
            texts, self.window, 1 if self.is_exact else self.window, self.at_words
        )

    def item_windows(self, items: Sequence[Item]) -> Windows:
        """Extract item windows, with offsets relative to each item's start. See ``extract_windows``."""
        if self.is_exact:
            return extract_windows(
                [item.body for item in items], self.window, self.window
            )
        cores = [item.body[item.core_start : item.core_end] for item in items]
        windows, item_ids, offsets = extract_windows(cores, self.window, 1)
        return (
            windows,
            item_ids,
            offsets + np.array([item.core_start for item in items])[item_ids],
        )


class ItemIndex:
    """An LSH index of items, with one key table per walk in the scheme."""

    def __init__(self, items: Sequence[Item], scheme: Scheme) -> None:
        self.items, self.scheme = items, scheme
        windows, self._owners, self._offsets = scheme.item_windows(items)
        self._tables = [_WalkIndex(walk, windows) for walk in scheme.walks]

    def search(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Return the text index, item index and verified edit distance of each match."""
        min_distances: dict[tuple[int, int], int] = {}
        for (text_id, item_id, _), (min_start, max_start) in self.candidates(
            texts
        ).items():
            body, max_edits, *_ = self.items[item_id]
            padding = max_edits + MAX_WINDOW
            span = texts[text_id][
                max(min_start - padding, 0) : max_start + len(body) + padding
            ]
            if (distance := bounded_distance(body, span, max_edits)) is not None:
                min_distances[text_id, item_id] = min(
                    distance, min_distances.get((text_id, item_id), max_edits)
                )
        return ((*pair, distance) for pair, distance in min_distances.items())

    def candidates(
        self, texts: Sequence[bytes]
    ) -> dict[tuple[int, int, int], tuple[int, int]]:
        """Map (text, item, offset bucket) to the min and max start implied by key collisions."""
        windows, text_ids, offsets = self.scheme.text_windows(texts)
        start_ranges = {}
        for table in self._tables:
            hits, entries = table.collisions(windows)
            columns = (
                text_ids[hits],
                self._owners[entries],
                offsets[hits] - self._offsets[entries],
            )
            for text_id, item_id, start in zip(
                *(column.tolist() for column in columns)
            ):
                starts = (
                    start,
                    *start_ranges.get(
                        group_key := (text_id, item_id, start // START_RUN_BYTES), ()
                    ),
                )
                start_ranges[group_key] = min(starts), max(starts)
        return start_ranges


def _make_calibration_copy(item: Item, window: int, rng: np.random.Generator) -> bytes:
    copy = bytearray(item.body)
    for position in np.sort(rng.choice(len(copy), item.edits, replace=False))[::-1]:
        n_deleted, n_inserted = ((1, 0), (0, 1), (1, 1))[rng.integers(3)]
        copy[position : position + n_deleted] = [
            item.body[rng.integers(len(item.body))]
        ] * n_inserted
    return bytes(int(rng.integers(window))) + copy + bytes(window)


class _WalkIndex:
    """A sorted index of item window keys for a single walk."""

    def __init__(self, walk: Walk, windows: np.ndarray) -> None:
        keys = walk.keys(windows)
        self.walk = walk
        self._entries = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._entries]

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (query window, indexed window) pairs with equal keys."""
        keys = self.walk.keys(windows)
        hits = np.flatnonzero(
            self._low_bits_used[keys & (len(self._low_bits_used) - 1)]
        )
        starts = self._keys.searchsorted(keys[hits])
        is_match = self._keys.take(starts, mode="clip") == keys[hits]
        hits, starts = hits[is_match], starts[is_match]
        counts = self._keys.searchsorted(keys[hits], side="right") - starts
        return np.repeat(hits, counts), self._entries[ragged_range(starts, counts)]

    @cached_property
    def _low_bits_used(self) -> np.ndarray:
        bitmap = np.zeros(8 << len(self._keys).bit_length(), bool)
        bitmap[self._keys & (len(bitmap) - 1)] = True
        return bitmap


def extract_windows(
    texts: Sequence[bytes], window: int, stride: int, at_words: bool = False
) -> Windows:
    """Return full-length windows as matrix columns, with each window's text index and offset."""
    lengths = np.array([len(text) for text in texts])
    counts = np.maximum((lengths - window) // stride + 1, 0)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    offsets = stride * ragged_range(np.zeros_like(counts), counts)
    data = np.frombuffer(b"".join([*texts, bytes(window)]), np.uint8)
    starts = (np.cumsum(lengths) - lengths)[text_ids] + offsets
    selection = data[starts] == ord(" ") if at_words else slice(None)
    windows = np.lib.stride_tricks.sliding_window_view(data, window)[starts[selection]]
    return np.ascontiguousarray(windows.T), text_ids[selection], offsets[selection]
