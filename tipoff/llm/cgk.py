"""Locality-sensitive hashing for edit distance, with exact distances to verify candidate matches.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each
step emits the current byte, and a random bit for that step and byte decides whether to advance.
Walks over similar strings resynchronise after an edit, so their outputs are close in Hamming
distance, and sampling a few output positions gives a hash key that they are likely to share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

SAMPLED_STEPS = 14

_GRAM_BYTES = 4
_STATE_BITS = 16
_CACHE_SIZED_WINDOWS = 8192


@dataclass(frozen=True)
class Walk:
    """A CGK walk: advance flags (``moves``) and key increments (``codes``) by step and byte."""

    moves: np.ndarray
    codes: np.ndarray

    @classmethod
    def random(cls, window_size: int, rng: np.random.Generator) -> Walk:
        """Create a random walk for windows of up to 128 bytes, with stratified sampling of steps.

        A byte takes two steps on average, so a longer walk would mostly read padding.
        """
        n_steps = max(1, 7 * window_size // 4)
        strata = np.array_split(np.arange(n_steps), min(SAMPLED_STEPS, n_steps))
        codes = np.zeros((n_steps, 256), np.int64)
        for stratum in strata:
            codes[rng.choice(stratum)] = rng.integers(1 << 42, size=256)
        return cls(rng.random((n_steps, 256)) < 0.5, codes)

    @classmethod
    def straight(cls, window_size: int, rng: np.random.Generator) -> Walk:
        """Create an exact-match walk that reads and samples every byte once."""
        return cls(
            np.ones((window_size, 256), bool),
            rng.integers(1 << 40, size=(window_size, 256)),
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the hash key of each column of a byte matrix. Padding does not affect the key."""
        totals = np.zeros(windows.shape[1], np.int64)
        for start in range(0, len(totals), _CACHE_SIZED_WINDOWS):
            batch = slice(start, start + _CACHE_SIZED_WINDOWS)
            batch_totals = totals[batch]
            for input_bytes in windows[:, batch]:
                state = batch_totals & ((1 << _STATE_BITS) - 1)
                state += input_bytes
                batch_totals += self._per_byte.take(state)
        return totals >> _STATE_BITS

    @cached_property
    def _per_byte(self) -> np.ndarray:
        """Per-byte transition table: summed codes in high bits, 256 * step count in low bits."""
        table = np.zeros((len(self.moves) + 1, 256), np.int64)
        for step in reversed(range(len(self.moves))):
            remaining = np.where(self.moves[step], 0, table[step + 1])
            table[step] = (self.codes[step] << _STATE_BITS) + 256 + remaining
        return table.ravel()


def bounded_distance(pattern: bytes, text: bytes, edits: int) -> int | None:
    """Return ``infix_distance``, or None if it exceeds ``edits``.

    An edit only changes the n-grams overlapping it, so counting missing n-grams rejects most texts.
    """
    if pattern in text:
        return 0
    ngrams = {text[i : i + _GRAM_BYTES] for i in range(len(text))}
    starts = range(len(pattern) - _GRAM_BYTES + 1)
    if (
        sum(pattern[i : i + _GRAM_BYTES] not in ngrams for i in starts)
        > _GRAM_BYTES * edits
    ):
        return None
    return distance if (distance := infix_distance(pattern, text)) <= edits else None


def infix_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``pattern`` to any ``text`` substring (Myers, 1999)."""
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = mask, 0
    min_distance = distance = len(pattern)
    for byte in text:
        matches = match_masks[byte] | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_bit:
            distance += 1
        elif horiz_neg & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return min_distance
