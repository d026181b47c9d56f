"""Vectorized tokenization and term counting over Arrow arrays."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


class TermCounts(NamedTuple):
    """Sparse term frequencies, sorted by ``text`` and then by ``term``.

    ``text`` indexes into the input texts, and ``term`` indexes into ``vocabulary``.
    """

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    vocabulary: pa.BinaryArray


class TermTokenizer:
    """Tokenizer that splits text into maximal runs of ``token_chars`` and non-ASCII characters.

    Only A-Z are lowercased, so terms do not depend on the Unicode version.
    """

    def __init__(self, token_chars: str):
        byte_table = (
            byte if byte >= 128 or chr(byte) in token_chars else 32
            for byte in range(256)
        )
        self._folding = bytes(byte_table).lower()

    def count(self, texts: pa.Array) -> TermCounts:
        """Count the terms in UTF-8 ``texts``, which must not contain nulls."""
        normalised = [text.translate(self._folding) for text in texts.to_pylist()]
        token_lists = pc.ascii_split_whitespace(
            pa.array(normalised, pa.binary()).view(pa.string())
        )
        tokens = token_lists.flatten().view(pa.binary())
        is_term = pc.binary_length(tokens).to_numpy() > 0
        terms = pc.dictionary_encode(tokens.filter(is_term))
        text_indices = (
            pc.list_parent_indices(token_lists).to_numpy()[is_term].astype(np.int64)
        )
        packed_keys, counts = np.unique(
            text_indices << 32 | terms.indices.to_numpy(), return_counts=True
        )
        return TermCounts(
            packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, terms.dictionary
        )


LETTERS = TermTokenizer(string.ascii_letters)
LETTERS_AND_DIGITS = TermTokenizer(string.ascii_letters + string.digits)


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
