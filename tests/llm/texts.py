"""Synthetic text data and helpers for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that operators use for their own columns, and some that are awkward to quote.
CONFLICTING_COLUMN_NAMES = (
    "key hash block places body bits count host pivot template spans group text_hash row _work0 "
    "N_WORDS n_lines score kept item_id n_tokens failure_bits a.b"
).split()

COMMON_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\r\n\t\x0b\x0c",
    "one",
    "12 34",
    "é\xa0ü x",
    "😀 日本語",
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ne ri mo lu sa ke vi do"
) -> str:
    """Generate ``num_words`` random space-separated words from ``syllables``."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(
    result_df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert column names are unique and conflicting columns not in ``replaced`` are unchanged."""
    column_names = [name.lower() for name in result_df.columns]
    assert len(column_names) == len(set(column_names))
    row = result_df.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced
    )
