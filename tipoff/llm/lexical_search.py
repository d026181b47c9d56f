"""Exact BM25 ranking of a whole corpus for a set of query items, using dense matrix multiplication.

Items are processed in blocks of bounded size, and each block is scored against all documents
without shuffling any text. Within a block, each *tile* of items has a weight matrix over only the
terms those items use. Each tile of documents has an impact matrix over the same terms, and one BLAS
multiplication computes all their scores. Weights and impacts are integers, bounded so that no
partial sum reaches 2^53, which keeps double precision exact regardless of BLAS summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.batches import prepare_workers
from tipoff.llm.frames import utf8_bytes
from tipoff.llm.terms import LETTERS_AND_DIGITS, TermCounts, chunk_by_size
from tipoff.operators.ordering import number_rows
from tipoff.sources.scratch import materialize

BLOCK_BYTES = 1 << 20
TILE_ITEMS = 64
TILE_DOCUMENTS = 512
TILE_TERMS = 2048
# Maximum number of tasks whose top-k results for an item are merged in a single group.
MERGED_TASKS = 1024

_EXACT_BITS, _IMPACT_BITS = 53, 20
_HIT_DTYPE = np.dtype(
    [("item", "i8"), ("score", "i8"), ("has_no_id", "?"), ("doc_id", "i8")]
)
_HITS_SCHEMA = "item long, doc_id long, score long"
# Sentinel term IDs for the number of documents with at least one term and the total term count.
_DOCUMENTS, _TERMS = -1, -2


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def term_weights(self, n_documents: int, frequencies: np.ndarray) -> np.ndarray:
        """Return inverse document frequencies in thousandths."""
        ratios = (
            (2 * n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_norms(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return ``1 - b + b * length / mean length`` in percent. Intermediates may exceed 64 bits."""
        scale = self.b_percent * n_documents
        base = 100 - self.b_percent
        return np.array(
            [base + scale * n // n_terms for n in lengths.tolist()], np.int64
        )

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return ``count / (count + k1 * norm)`` in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = 20,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top_k`` documents per item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` must have ``item_id`` and ``text``. The score is the sum of term weight times document
    impact over the item's terms, including repeats. Only positive scores are ranked, starting at 1,
    with ties broken by ascending ``doc_id``, nulls last. Corpus statistics cover all rows with at
    least one term. Documents are not deduplicated, so each duplicate is counted and may be ranked.

    Null and empty texts have no terms, so they never match. Neither items nor documents are
    truncated. Items are deduplicated, but those with the same (possibly null) ID and different text
    are ranked separately. Other columns are not read, so their names cannot collide. If either input
    is empty, so is the result. The corpus is scanned twice per ``block_bytes`` of items.
    """
    if top_k < 1 or block_bytes < 1:
        raise ValueError("top_k and block_bytes must be positive")
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        utf8_bytes().alias("body"), F.col("doc_id").cast("long").alias("doc_id")
    )
    distinct_df = items.select("item_id", utf8_bytes().alias("body")).distinct()
    numbered_df = materialize(
        number_rows(distinct_df, ["body", "item_id"], name="item")
    )
    n_blocks = (
        numbered_df.agg(F.sum(F.length("body"))).first()[0] or 0
    ) // block_bytes + 1
    blocks = (
        numbered_df.filter(F.col("item") % n_blocks == block_id)
        for block_id in range(n_blocks)
    )
    hits_df = reduce(
        DataFrame.union, (_search(texts, block, top_k, scoring) for block in blocks)
    )
    return hits_df.join(numbered_df.drop("body"), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


class _Postings(NamedTuple):
    """Query term frequencies for a batch of documents, sorted by document, and full document lengths."""

    document: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, bodies: pa.Array, vocabulary: pa.Array) -> _Postings:
        doc_terms = LETTERS_AND_DIGITS.count(bodies)
        term = (
            pc.index_in(doc_terms.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[doc_terms.term]
        )
        lengths = np.bincount(doc_terms.text, doc_terms.count, len(bodies)).astype(
            np.int64
        )
        return cls(
            *(column[term >= 0] for column in (doc_terms.text, term, doc_terms.count)),
            lengths,
        )


class ItemTile:
    """The weight matrix for a tile of ``items`` over the ``terms`` they use.

    Weights are split into *limbs* narrow enough that limb times impact, summed over ``TILE_TERMS``
    terms, stays below 2^53. Only items with a very high term frequency need a second limb.
    """

    def __init__(self, item: np.ndarray, term: np.ndarray, weight: np.ndarray):
        self.items, row = np.unique(item, return_inverse=True)
        self.terms, column = np.unique(term, return_inverse=True)
        limb_bits = _EXACT_BITS - _IMPACT_BITS - (TILE_TERMS - 1).bit_length()
        self._limbs: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for start in range(0, len(self.terms), TILE_TERMS):
            in_range = np.flatnonzero((column >= start) & (column < start + TILE_TERMS))
            rows, limb_row = np.unique(row[in_range], return_inverse=True)
            for shift in range(0, int(weight[in_range].max()).bit_length(), limb_bits):
                limb = np.zeros((len(rows), min(TILE_TERMS, len(self.terms) - start)))
                limb[limb_row, column[in_range] - start] = (
                    weight[in_range] >> shift
                ) % (1 << limb_bits)
                self._limbs.append((start, shift, rows, limb))

    def scores(
        self,
        n_documents: int,
        document: np.ndarray,
        term: np.ndarray,
        impact: np.ndarray,
    ) -> np.ndarray:
        """Return the exact score matrix, with one row per item and one column per document."""
        term_to_column = np.full(max(self.terms[-1], term.max(initial=0)) + 1, -1)
        term_to_column[self.terms] = np.arange(len(self.terms))
        scores = np.zeros((len(self.items), n_documents), np.int64)
        for start, shift, rows, limb in self._limbs:
            column = term_to_column[term] - start
            in_range = (column >= 0) & (column < limb.shape[1])
            impacts = np.zeros((n_documents, limb.shape[1]))
            impacts[document[in_range], column[in_range]] = impact[in_range]
            scores[rows] += (limb @ impacts.T).astype(np.int64) << shift
        return scores


def _search(texts: DataFrame, block: DataFrame, top_k: int, scoring: Bm25) -> DataFrame:
    """Rank documents for one block of items and materialize the hits."""
    sc = texts.sparkSession.sparkContext
    items = block.select("item", "body").toArrow()
    item_terms = LETTERS_AND_DIGITS.count(items["body"].combine_chunks())
    vocabulary = sc.broadcast(item_terms.vocabulary)
    partial_stats_df = texts.select("body").mapInArrow(
        partial(_compute_corpus_stats, vocabulary), "term int, n long"
    )
    stats = partial_stats_df.groupBy("term").sum("n").toArrow()
    totals = np.zeros(len(item_terms.vocabulary) + 2, np.int64)
    totals[stats[0].to_numpy()] = stats[1].to_numpy()
    n_documents = int(totals[_DOCUMENTS])
    n_terms = max(int(totals[_TERMS]), 1)

    weights = scoring.term_weights(n_documents, totals[:-2])
    tiles = sc.broadcast(
        _build_item_tiles(item_terms, items["item"].to_numpy(), weights)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = [_TopKAccumulator(tile.items, top_k) for tile in tiles.value]
        for chunk, postings in _iter_postings(batches, vocabulary.value):
            norms = scoring.length_norms(postings.lengths, n_documents, n_terms)
            impact = scoring.impacts(postings.count, norms[postings.document])
            for start in range(0, len(chunk), TILE_DOCUMENTS):
                ids = chunk["doc_id"][start : start + TILE_DOCUMENTS]
                tile_slice = slice(
                    *postings.document.searchsorted([start, start + TILE_DOCUMENTS])
                )
                entries = (
                    postings.document[tile_slice] - start,
                    postings.term[tile_slice],
                    impact[tile_slice],
                )
                for tile, accumulator in zip(tiles.value, accumulators):
                    accumulator.offer(tile.scores(len(ids), *entries), ids)
        return (accumulator.as_batch() for accumulator in accumulators)

    hits_df = texts.mapInArrow(score_partition, _HITS_SCHEMA)
    salted_df = hits_df.withColumn(
        "lane", F.floor(F.spark_partition_id() / MERGED_TASKS)
    )
    ranked_df = materialize(
        _top_k_per_group(
            _top_k_per_group(salted_df, ["item", "lane"], top_k), ["item"], top_k
        )
    )
    for broadcast_var in (vocabulary, tiles):
        broadcast_var.destroy()
    return ranked_df


def _build_item_tiles(
    item_terms: TermCounts, item_numbers: np.ndarray, weights: np.ndarray
) -> list[ItemTile]:
    entries = (
        item_numbers[item_terms.text],
        item_terms.term,
        item_terms.count * weights[item_terms.term],
    )
    split_points = item_terms.text.searchsorted(
        np.arange(TILE_ITEMS, len(item_numbers), TILE_ITEMS)
    )
    chunks = zip(*(np.split(column, split_points) for column in entries))
    return [ItemTile(*chunk) for chunk in chunks if len(chunk[0])]


def _iter_postings(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[tuple[pa.RecordBatch, _Postings]]:
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["body"]).to_numpy().astype(np.int64)
        ):
            yield batch[row_slice], _Postings.of(batch["body"][row_slice], vocabulary)


def _compute_corpus_stats(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, total term count and number of documents with terms."""
    vocab_size = len(vocabulary.value)
    totals = np.zeros(vocab_size + 2, np.int64)
    for _, postings in _iter_postings(batches, vocabulary.value):
        totals[:vocab_size] += np.bincount(postings.term, minlength=vocab_size)
        totals[_TERMS] += postings.lengths.sum()
        totals[_DOCUMENTS] += np.count_nonzero(postings.lengths)
    terms = np.append(np.arange(vocab_size), [_TERMS, _DOCUMENTS]).astype(np.int32)
    yield pa.record_batch({"term": terms[totals > 0], "n": totals[totals > 0]})


class _TopKAccumulator:
    """Tracks the top-k documents within a partition for each item in a tile."""

    def __init__(self, items: np.ndarray, top_k: int):
        self._items, self._top_k = items, top_k
        self._hits = np.empty(0, _HIT_DTYPE)
        self._least = np.ones(len(items), np.int64)

    def offer(self, scores: np.ndarray, ids: pa.Array) -> None:
        """Merge a tile of scores into the top k, breaking ties at the cutoff by document ID."""
        thresholds, k = self._least, self._top_k
        if len(ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero(scores >= thresholds[:, None])
        has_no_id = np.asarray(ids.is_null())[column]
        doc_id = ids.fill_null(0).to_numpy()[column]
        new_hits = np.rec.fromarrays(
            [row, scores[row, column], has_no_id, doc_id], dtype=_HIT_DTYPE
        )
        hits = np.concatenate([self._hits, new_hits])
        hits = hits[
            np.lexsort(
                (hits["doc_id"], hits["has_no_id"], -hits["score"], hits["item"])
            )
        ]
        rank = np.arange(len(hits)) - hits["item"].searchsorted(hits["item"])
        self._hits, kth_hits = hits[rank < k], hits[rank == k - 1]
        self._least[kth_hits["item"]] = kth_hits["score"]

    def as_batch(self) -> pa.RecordBatch:
        row, score, has_no_id, doc_id = (
            self._hits[name].copy() for name in _HIT_DTYPE.names
        )
        ids = pa.array(doc_id, mask=has_no_id)
        return pa.record_batch(
            {"item": self._items[row], "doc_id": ids, "score": score}
        )


def _top_k_per_group(
    hits_df: DataFrame, group_cols: list[str], top_k: int
) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_k
    )
