"""Data selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to the target text and
one to the raw corpus. Documents are then sampled without replacement in proportion to their
likelihood ratio, which shifts the corpus towards the target distribution.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tipoff.llm.batches import prepare_workers, make_row_udf, slice_by_bytes
from tipoff.llm.frames import ROW_KEY, row_key, utf8_bytes
from tipoff.operators.ordering import ORDINAL, number_rows
from tipoff.sources.scratch import materialize

N_BUCKETS = 10_000

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target`` to ``raw``, fitted on all rows.

    The raw model uses add-one smoothing. The target model gets the same total pseudocount,
    distributed according to the raw model, so an empty target yields log ratios of zero.
    """
    raw_counts = bucket_counts(raw, n_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = bucket_counts(target, n_buckets) + n_buckets * raw_probs
    return np.log(target_counts / target_counts.sum() / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Resample documents, returning only ``doc_id``, ``n_ngrams``, ``log_weight``, ``rank`` and ``kept``.

    Every row is returned, ranked from 1 by log weight plus Gumbel noise. Exactly the top ``share``
    of rows, rounded up, is flagged as ``kept``. The noise is a hash of the seed, the nullable ID and
    the text, so it is deterministic across retries. Duplicate rows tie and get consecutive ranks.
    Null or blank texts have no n-grams and a log weight of 0, and rank last. Texts are never
    truncated. Other columns are not read, so their names cannot collide. Empty input yields no rows.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    weight_udf = make_row_udf(
        docs.sparkSession,
        partial(_compute_log_weight, log_ratios),
        "n_ngrams long, log_weight double",
    )
    weighted_df = docs.select(*row_key(), weight_udf(utf8_bytes()).alias("w")).select(
        *ROW_KEY, "w.*"
    )
    # A unique tiebreaker lets the sort split any number of duplicate rows across partitions.
    weighted_df = materialize(
        weighted_df.withColumn("copy", F.monotonically_increasing_id())
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 12) + 0.5) / (
        1 << 52
    )
    gumbel = -F.log(-F.log(uniform))
    perturbed_df = weighted_df.withColumn("lateness", -(F.col("log_weight") + gumbel))
    rank = F.col(ORDINAL) + 1
    sample_size = math.ceil(round(share * weighted_df.count(), 6))
    return number_rows(
        perturbed_df, [F.col("n_ngrams") == 0, "lateness", *ROW_KEY, "copy"]
    ).select(
        "doc_id",
        "n_ngrams",
        "log_weight",
        rank.alias("rank"),
        (rank <= sample_size).alias("kept"),
    )


def bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits at most one row per bucket."""
    prepare_workers(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch[0]):
                buckets = [
                    ngram_buckets(body, n_buckets)
                    for body in batch[0][row_slice].to_pylist()
                ]
                counts += np.bincount(np.concatenate(buckets), minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], ["bucket", "n"]
        )

    partial_counts_df = docs.select(utf8_bytes()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = np.zeros(n_buckets)
    for bucket, total in partial_counts_df.groupBy("bucket").sum("n").collect():
        totals[bucket] = total
    return totals


def ngram_buckets(body: bytes, n_buckets: int) -> np.ndarray:
    """Hash each unigram and bigram to a bucket. Tokens are words and runs of punctuation."""
    token_hashes = np.fromiter(
        map(xxh3_64_intdigest, _TOKEN.findall(body.lower())), np.uint64
    )
    ngram_hashes = np.concatenate(
        [token_hashes, token_hashes[:-1] * _PAIR_MULTIPLIER + token_hashes[1:]]
    )
    return (ngram_hashes >> np.uint64(1)).astype(np.int64) % n_buckets


def _compute_log_weight(log_ratios: np.ndarray, body: bytes) -> tuple[int, float]:
    buckets = ngram_buckets(body, len(log_ratios))
    return len(buckets), log_ratios[buckets].sum()
