"""Language identification using a byte-level CNN applied to every window of a text."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tipoff.llm import byte_cnn
from tipoff.llm.batches import make_batch_udf
from tipoff.llm.frames import bind, utf8_bytes, text_or_empty, with_struct_fields

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_LANGUAGES = 1000

_IS_LETTER_BYTE = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: byte_cnn.ByteCnn | None

    def predict(self, bodies: Sequence[bytes]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each UTF-8 text."""
        if self.network is None:
            return [(UNDETERMINED, 0.0)] * len(bodies)
        windows, text_ids = _split_into_windows(bodies)
        letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
        scores = np.zeros((len(bodies), len(self.languages)))
        np.add.at(scores, text_ids, letter_counts * self.network.probabilities(windows))
        return [
            (self.languages[label], max_score / total) if total else (UNDETERMINED, 0.0)
            for label, max_score, total in zip(
                scores.argmax(axis=1), scores.max(axis=1), scores.sum(axis=1)
            )
        ]


def fit_language_model(
    labelled_df: DataFrame, max_documents: int = 8000, steps: int = 1000, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_documents`` sampled rows.

    Rows with no language or no letters are ignored, and texts are deduplicated. The sample is
    balanced across languages as far as their row counts allow. Sampling uses a content hash, so the
    model does not depend on partitioning. Windows for the training ``steps`` are sampled evenly
    across texts and over each text's full length. With no usable training data (e.g. an empty
    table), the model predicts ``und`` for every text.
    """
    sample = training_sample(
        labelled_df, max_documents, steps * byte_cnn.BATCH_WINDOWS, seed
    )
    examples = [(row.lang, window) for row in sample for window in row.windows]
    languages, labels = np.unique([lang for lang, _ in examples], return_inverse=True)
    windows, example_ids = _split_into_windows([window for _, window in examples])
    if not len(windows):
        return LanguageModel((), None)
    network = byte_cnn.train(windows, labels[example_ids], len(languages), steps, seed)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, using only ``text`` and without a shuffle.

    The score is the language's mean probability over all windows, weighted by letter count, so a
    multilingual text scores roughly the proportion of its dominant language. Ties go to the
    language that sorts first. Null texts and texts with no letters get ``und`` with score 0.

    Rows are classified independently and never truncated, so duplicates get identical results and
    empty input yields empty output. Existing columns with the two output names are overwritten.
    """
    predict_udf = make_batch_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(utf8_bytes()))


def training_sample(
    labelled_df: DataFrame, max_documents: int, n_windows: int, seed: int
) -> list[Row]:
    """Collect each sampled text's ``lang`` and ``windows``, about ``n_windows`` windows in total."""
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return []
    count_by_lang = F.create_map(*(F.lit(value) for pair in counts for value in pair))
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 12)
    # A uniform value times the language's row count approximates the row's rank in that language.
    rank = sample_hash / (1 << 52) * count_by_lang[F.col("lang")]
    n_per_text = math.ceil(
        n_windows / min(sum(size for _, size in counts), max_documents)
    )
    windows = bind(
        F.struct(utf8_bytes().alias("body"), sample_hash.alias("draw")),
        partial(_sample_windows, n_per_text),
    )
    return (
        valid_df.filter(
            rank < _per_language_quota([size for _, size in counts], max_documents)
        )
        .select(rank.alias("rank"), "lang", windows.alias("windows"))
        .distinct()
        .orderBy("rank", "lang", "windows")
        .limit(max_documents)
        .collect()
    )


def _sample_windows(wanted: int, text: Column) -> Column:
    """Sample up to ``wanted`` evenly spaced windows from ``text.body``, offset by ``text.draw``."""
    size = WINDOW_BYTES - len("  ")
    n_available = F.ceil(F.length(text["body"]) / size)
    n_sampled = F.least(n_available, F.lit(wanted))
    offset = text["draw"] % n_available
    return F.transform(
        F.sequence(F.lit(0), n_sampled - 1),
        lambda i: F.substr(
            text["body"],
            F.floor((i * n_available + offset) / n_sampled) * size + 1,
            F.lit(size),
        ),
    )


def _per_language_quota(sizes: Sequence[int], total: int) -> float:
    """Return the per-language cap that yields ``total`` rows, allowing for languages below the cap."""
    sorted_sizes = np.sort(sizes)
    remaining = total - (np.cumsum(sorted_sizes) - sorted_sizes)
    return float((remaining / np.arange(len(sizes), 0, -1)).max())


def _split_into_windows(bodies: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased windows as matrix rows with their text indices, skipping texts with no letters."""
    padded = []
    for body in bodies:
        text = body.decode(errors="ignore")
        lowercased = (
            f" {text.lower()} ".encode() if any(map(str.isalpha, text)) else b""
        )
        padded.append(lowercased + b" " * (-len(lowercased) % WINDOW_BYTES))
    counts = np.array([len(text) // WINDOW_BYTES for text in padded], int)
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, np.repeat(np.arange(len(bodies)), counts)
