"""Per-task steps of substring deduplication: suffix selection and repeat extraction.

The suffix tree is sparse. Each window has an *anchor*, the start of its minimizer (the n-gram with
the smallest hash), so identical windows have anchors at the same offset. Only suffixes that start
at an anchor become leaves, about one in fifteen, but every repeated window still falls under a
deep node. Each leaf stores its *context*, the words of all windows that share its anchor, so a
subtree can be built without any other text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tipoff.llm.batches import ragged_range

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def min_phrase_words(window: int) -> int:
    """Return the minimizer length: the minimum word count from an anchor to its window's end."""
    return max(1, window // 4)


def prefix_lengths(window: int) -> list[int]:
    """Return the allowed subtree prefix lengths, in words."""
    max_length = min_phrase_words(window)
    return [1 << power for power in range((max_length - 1).bit_length())] + [max_length]


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes of a batch of texts. Positions are word indices across the whole batch."""

    text: bytes
    word_offsets: np.ndarray
    text_starts: np.ndarray
    firsts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    prefix_hashes: np.ndarray

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-separated text of each ``[start, end)`` word range."""
        byte_starts = self.word_offsets[starts]
        byte_ends = self.word_offsets[ends] - 1
        return [
            self.text[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]


def anchored_suffixes(bodies: Sequence[bytes], window: int) -> Suffixes:
    """Find all anchors, along with their context ranges and prefix hashes."""
    normalised_texts, hashes_by_text = [], []
    for body in bodies:
        words = body.split()
        hashes_by_text.append(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        )
        normalised_texts.append(b" ".join([*words, b""]))
    text = b"".join(normalised_texts)
    hashes = np.concatenate(hashes_by_text)
    word_counts = np.array([len(word_hashes) for word_hashes in hashes_by_text])
    text_starts = np.cumsum(word_counts) - word_counts

    ngram_hashes = {1: hashes}
    for length in range(2, min_phrase_words(window) + 1):
        ngram_hashes[length] = (
            ngram_hashes[length - 1][:-1] * _MULTIPLIER + hashes[length - 1 :]
        )
    window_starts = ragged_range(text_starts, np.maximum(word_counts - window + 1, 0))
    n_candidates = window - min_phrase_words(window) + 1
    window_anchors = _sliding_argmin(
        ngram_hashes[min_phrase_words(window)], n_candidates
    )[window_starts]
    anchors, first_indices, counts = np.unique(
        window_anchors, return_index=True, return_counts=True
    )
    prefixes = np.array(
        [ngram_hashes[length][anchors] for length in prefix_lengths(window)]
    )
    return Suffixes(
        text=text,
        word_offsets=np.append(
            0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1
        ),
        text_starts=text_starts,
        firsts=window_starts[first_indices],
        anchors=anchors,
        ends=window_starts[first_indices] + counts - 1 + window,
        prefix_hashes=(prefixes >> np.uint64(1)).astype(np.int64),
    )


def maximal_repeats(
    contexts: Sequence[bytes], anchor_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return leaf indices and context-relative word ranges of repeats of ``window`` words or more.

    ``anchor_offsets`` is the number of words before each anchor. An internal node represents a
    right-maximal repeat. If it is ``lookback`` words shorter than a window, its leaves still
    contain a repeated window if they also share the ``lookback`` words before their anchors.
    Words are compared exactly.
    """
    words = pc.split_pattern(pa.array(contexts, pa.large_binary()), b" ")
    symbols = words.values.dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    anchors = offsets[:-1] + anchor_offsets
    lookback_limit = window - min_phrase_words(window)

    order, depths = _build_compact_trie(
        symbols, anchors, offsets[1:] - anchors, window, direction=1
    )
    matches_previous = depths >= min_phrase_words(window)
    under_deep_node = matches_previous | np.roll(matches_previous, -1)
    leaves = order[under_deep_node]
    depths = depths[under_deep_node]
    reverse_order, reverse_depths = _build_compact_trie(
        symbols, anchors[leaves] - 1, anchor_offsets[leaves], lookback_limit, -1
    )

    repeats = np.zeros((lookback_limit + 1, len(leaves)), bool)
    for lookback in range(lookback_limit + 1):
        node_ids = np.cumsum(depths < window - lookback) * (len(leaves) + 1)
        node_ids[reverse_order] += np.cumsum(reverse_depths < lookback)
        _, inverse, counts = np.unique(
            node_ids, return_inverse=True, return_counts=True
        )
        repeats[lookback] = counts[inverse] > 1
    has_repeat = repeats.any(axis=0)
    leaves = leaves[has_repeat]
    repeats = repeats[:, has_repeat]
    min_lookback = repeats.argmax(axis=0)
    max_lookback = lookback_limit - repeats[::-1].argmax(axis=0)
    return (
        leaves,
        anchor_offsets[leaves] - max_lookback,
        anchor_offsets[leaves] - min_lookback + window,
    )


def _build_compact_trie(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_depth: int,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the array representation of a compact trie of paths through ``symbols``.

    Return the leaves in sorted order and the longest common prefix (LCP) length of each with its
    predecessor. Runs of LCP values of at least ``d`` correspond to internal nodes of depth ``d``
    or more.
    """
    steps = np.arange(max_depth + 1)
    paths = symbols.take(starts[:, None] + direction * steps, mode="clip")
    paths[steps >= lengths[:, None]] = -1
    order = np.argsort(paths.view(f"S{paths.itemsize * len(steps)}").ravel())
    paths = paths[order]
    depths = np.zeros(len(paths), int)
    depths[1:] = ((paths[1:] != paths[:-1]) | (paths[1:] < 0)).argmax(axis=1)
    return order, depths


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_HALF).astype(np.int64)
