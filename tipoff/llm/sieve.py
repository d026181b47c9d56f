"""A size-bounded Bloom filter that keeps unmatched rows out of a join's shuffle.

Each key takes a few bits, compared with a hundred bytes or more in a broadcast table, so the filter
can still be broadcast when the table it was built from is far too large for a broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.sources.scratch import materialize

MAX_BITS = 1 << 28
BITS_PER_KEY = 64

_WORD_BITS = 64
_PAGE_WORDS = 64
_PAGE_BITS = _PAGE_WORDS * _WORD_BITS


@dataclass(frozen=True)
class BloomFilter:
    """A single-hash Bloom filter of ``n_bits`` bits, stored as ``words`` per non-empty ``page``."""

    pages: DataFrame
    n_bits: int

    @classmethod
    def of(cls, materialized_keys: DataFrame, key_hash: Column) -> BloomFilter | None:
        """Build a filter from a table's keys, or return None if so many keys would saturate it."""
        n_keys = materialized_keys.count()
        if n_keys > MAX_BITS:
            return None
        n_bits = min(max(n_keys, 1) * BITS_PER_KEY, MAX_BITS)
        page, word, bit = _bit_address(key_hash, n_bits)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        words = F.transform(
            F.sequence(F.lit(0), F.lit(_PAGE_WORDS - 1)),
            lambda word_index: F.coalesce(
                F.try_element_at("used", word_index), F.lit(0)
            ),
        )
        pages = (
            materialized_keys.groupBy(page.alias("page"), word.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .groupBy("page")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "used"
                )
            )
            .select("page", words.alias("words"))
        )
        return cls(materialize(pages), n_bits)

    def split(
        self, rows: DataFrame, key_hash: Column, temp_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle.

        ``temp_column`` must not be the name of an existing column in ``rows``.
        """
        page, word, bit = _bit_address(key_hash, self.n_bits)
        pages = F.broadcast(self.pages.select(F.struct("*").alias(temp_column)))
        joined = rows.join(pages, page == F.col(temp_column)["page"], "left")
        might_match = F.getbit(F.col(temp_column)["words"][word], bit).eqNullSafe(1)
        return joined.filter(might_match).drop(temp_column), joined.filter(
            ~might_match
        ).drop(temp_column)


def _bit_address(key_hash: Column, n_bits: int) -> tuple[Column, Column, Column]:
    bit_index = F.pmod(key_hash, F.lit(n_bits))
    parts = (
        bit_index / _PAGE_BITS,
        bit_index % _PAGE_BITS / _WORD_BITS,
        bit_index % _WORD_BITS,
    )
    return tuple(F.floor(part).cast("int") for part in parts)
