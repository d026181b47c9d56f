"""Byte-pair merging as a streaming transducer (Berglund and van der Merwe, 2023)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

Merge = tuple[int, int, int]


class MergeTransducer:
    """Converts a stream of symbols to tokens, buffering at most ``2 * lookahead + 1`` symbols.

    ``merges`` are ``(left, right, result)`` ids in order of priority.
    """

    def __init__(self, merges: Sequence[Merge]) -> None:
        self._ranks: dict[int, dict[int, int]] = defaultdict(dict)
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank
        self._results = [result for _, _, result in merges]
        self._lengths = _token_lengths(merges)
        self.lookahead = _sufficient_lookahead(merges, self._lengths)

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield each token of a word once no later symbol can change it."""
        symbols = iter(symbols)
        capacity = 2 * self.lookahead + 1
        buffer = list(islice(symbols, capacity))
        while len(buffer) == capacity:
            consumed = 0
            for token in self._merge(buffer):
                length = self._lengths.get(token, 1)
                if consumed + length > capacity - self.lookahead:
                    break
                consumed += length
                yield token
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        yield from self._merge(buffer)

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply the highest-priority merge, leftmost first, until none applies."""
        tokens = list(symbols)
        pair_ranks = self._ranks
        no_merge_rank = len(self._results)
        ranks = [
            pair_ranks[left].get(right, no_merge_rank)
            for left, right in pairwise(tokens)
        ]
        while ranks and (best_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(best_rank)
            tokens[index] = token = self._results[best_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = pair_ranks[tokens[index - 1]].get(
                    token, no_merge_rank
                )
            if index < len(ranks):
                ranks[index] = pair_ranks[token].get(tokens[index + 1], no_merge_rank)
        return tokens


def _token_lengths(merges: Sequence[Merge]) -> dict[int, int]:
    """Return the length in symbols of each merged token, and validate the merge order."""
    lengths: dict[int, int] = {}
    used: set[int] = set()
    for left, right, result in merges:
        if result in used:
            raise ValueError("A merge uses a token that a later merge makes")
        used.update((left, right))
        lengths[result] = lengths.get(left, 1) + lengths.get(right, 1)
    return lengths


def _sufficient_lookahead(merges: Sequence[Merge], lengths: dict[int, int]) -> int:
    """Return an upper bound on the number of trailing symbols that unread input can affect.

    The last token can merge with unread input as the left operand. That changes which token starts
    at its position, so a later merge whose right operand starts with it can consume the previous
    token, and so on. The bound is the longest such chain or the longest token, whichever is longer.
    """
    prefixes: dict[int, set[int]] = {}
    for left, _, result in merges:
        prefixes.setdefault(result, {result}).update(prefixes.get(left, (left,)))
    chain_lengths: dict[int, int] = {}
    for left, right, _ in reversed(merges):
        chain_length = lengths.get(left, 1) + chain_lengths.get(left, 0)
        for token in prefixes.get(right, (right,)):
            chain_lengths[token] = max(chain_lengths.get(token, 0), chain_length)
    return max([1, *lengths.values(), *chain_lengths.values()])
