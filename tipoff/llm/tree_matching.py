"""Simple tree matching (Yang, 1991), implemented iteratively with bounded memory.

Sibling lists are aligned by divide and conquer (Hirschberg, 1975), so only individual rows of the
dynamic programming table are held in memory.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence

import numpy as np

from tipoff.llm.dom import Node

MAX_CACHED_WEIGHTS = 200_000

NodePair = tuple[Node, Node]
# A coroutine that yields subtree pairs and receives their matching weights through send().
_MatchCoroutine = Generator[NodePair, int, np.ndarray]


def align_trees(left: Node, right: Node) -> Iterator[NodePair]:
    """Yield the node pairs of a maximum-weight matching that preserves ancestry and sibling order.

    Matched nodes have the same tag. A pair has weight 1, or 2 if the labels also match.
    """
    matcher, pending = _Matcher(), [(left, right)]
    while pending:
        a, b = pending.pop()
        if a.shape == b.shape:
            yield from zip(a.walk(), b.walk())
        else:
            yield a, b
            pending.extend(matcher.pair_up(a.children, b.children))


class _Matcher:
    def __init__(self) -> None:
        self._weights: dict[tuple[int, int], int] = {}

    def pair_up(
        self, left: Sequence[Node], right: Sequence[Node]
    ) -> Iterator[NodePair]:
        pending = [(left, right)]
        while pending:
            left, right = pending.pop()
            # Directly matching a common prefix of identical shapes is always optimal.
            prefix_len = 0
            while (
                prefix_len < min(len(left), len(right))
                and left[prefix_len].shape == right[prefix_len].shape
            ):
                prefix_len += 1
            yield from zip(left[:prefix_len], right)
            left = left[prefix_len:]
            right = right[prefix_len:]
            if not left or not right:
                continue
            mid = (len(left) + 1) // 2
            prefix_scores = self._run(self._best_by_prefix(left[:mid], right))
            if len(left) > 1:
                suffix_scores = self._run(
                    self._best_by_prefix(left[mid:][::-1], right[::-1])
                )
                split = (prefix_scores + suffix_scores[::-1]).argmax()
                pending += [(left[:mid], right[:split]), (left[mid:], right[split:])]
            elif prefix_scores[-1]:
                yield left[0], right[prefix_scores.argmax() - 1]

    def _best_by_prefix(
        self, left: Sequence[Node], right: Sequence[Node]
    ) -> _MatchCoroutine:
        """Compute the maximum matching weight between ``left`` and each prefix of ``right``."""
        shapes = [node.shape for node in right]
        _, first_indices, inverse = np.unique(
            shapes, return_index=True, return_inverse=True
        )
        unique_nodes = [right[index] for index in first_indices]
        scores = np.zeros(len(right) + 1, np.int32)
        for node in left:
            weights = np.empty(len(unique_nodes), np.int32)
            for index, candidate in enumerate(unique_nodes):
                weight = self._known_weight(node, candidate)
                weights[index] = (yield node, candidate) if weight is None else weight
            np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + weights[inverse]), out=scores[1:]
            )
        return scores

    def _known_weight(self, a: Node, b: Node) -> int | None:
        if a.tag != b.tag:
            return 0
        if a.shape == b.shape:
            return 2 * a.size
        if not a.children or not b.children:
            return 1 + (a.label == b.label)
        return self._weights.get((a.shape, b.shape))

    def _run(self, coroutine: _MatchCoroutine) -> np.ndarray:
        """Run ``coroutine`` to completion, computing requested weights on an explicit stack."""
        stack, weight = [(coroutine, None)], None
        while True:
            try:
                a, b = stack[-1][0].send(weight)
                stack.append((self._best_by_prefix(a.children, b.children), (a, b)))
                weight = None
            except StopIteration as stop:
                if len(stack) == 1:
                    return stop.value
                a, b = stack.pop()[1]
                if len(self._weights) >= MAX_CACHED_WEIGHTS:
                    self._weights.clear()
                weight = 1 + (a.label == b.label) + int(stop.value[-1])
                self._weights[a.shape, b.shape] = weight
