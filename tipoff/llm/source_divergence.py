"""Divergence between the term distributions of a corpus's sources, per language.

Texts are first deduplicated within each language, retaining a copy count per source, so each
distinct text is tokenized only once. Term counts are then weighted by the copy counts. Two sources
are compared only on terms that at least one of them uses. For all other terms both have their
smoothed zero-count probability, so a single multiplication accounts for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.batches import prepare_workers, ragged_range
from tipoff.llm.frames import materialise_lookup_table, utf8_bytes, text_or_empty
from tipoff.llm.sieve import BloomFilter
from tipoff.llm.terms import LETTERS, chunk_by_size
from tipoff.sources.scratch import materialize

FIXED_POINT_SCALE = 1_000_000_000
# Number of (term, source) counts a task buffers before aggregating and flushing them.
MAX_BUFFERED_COUNTS = 500_000
# Maximum size of the (term, source) probability matrix a task builds to compare sources.
CELLS_PER_BUCKET = 250_000

_GROUP_COLUMNS = ["lang", "source"]
_TERM_COUNTS_SCHEMA = "lang string, term binary, documents long, sources array<string>, counts array<long>"
_PAIR_DISTANCE_SCHEMA = "lang string, source string, item string, twice long"


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Rank the most divergent sources and most distinctive terms for each ``lang`` and ``source``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows.
    Smoothed term probabilities are computed per source and per language, in exact fixed-point
    arithmetic: ``1 + floor(1e9 * (count + smoothing) / (N + smoothing * V))``, where N is the sum
    of the source's or language's counts.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair``, the items are all other sources in the language, and the value is the L1 distance
    between the two distributions. In part ``term``, they are the ``top_terms`` terms used by the
    source whose probability there most exceeds their probability in the language. Ranks start at 1
    in descending order of value, with ties broken by the item's UTF-8 byte order.

    A null ``text``, ``lang`` or ``source`` is treated as empty, and a source without terms is still
    compared. Duplicate rows count as separate documents, and text is never truncated. Other columns
    are ignored, so their names cannot collide. Empty input gives no rows.
    """
    if min(min_documents, smoothing, top_terms) < 1:
        raise ValueError("min_documents, smoothing and top_terms must be positive")
    rows = docs.select(
        *(text_or_empty(name).alias(name) for name in _GROUP_COLUMNS),
        utf8_bytes().alias("body"),
    )
    term_counts = materialize(
        count_frequent_terms(collapse_copies(rows), min_documents)
    )
    group_totals = materialise_lookup_table(_group_totals(rows, term_counts))

    def smoothed_prob(count: Column, total_column: str) -> Column:
        # Use a decimal because a frequent term in a large corpus would overflow 64 bits.
        scaled = (count + smoothing).cast("decimal(20,0)") * FIXED_POINT_SCALE
        smoothed_total = F.greatest(
            F.col(total_column) + smoothing * F.col("n_terms"), F.lit(1)
        )
        return 1 + F.call_function("div", scaled, smoothed_total)

    term_probs = term_counts.join(group_totals, _GROUP_COLUMNS).withColumn(
        "share", smoothed_prob(F.col("count"), "total")
    )
    excess_prob = F.col("share") - smoothed_prob(F.col("lang_count"), "lang_total")
    term_scores = term_probs.select(
        *_GROUP_COLUMNS, F.col("term").alias("item"), excess_prob.alias("value")
    )
    distances = _pair_distances(
        term_probs, group_totals.withColumn("share", smoothed_prob(F.lit(0), "total"))
    )
    distinctive_terms = _rank_within_group(
        term_scores.filter(F.col("value") > 0), "term"
    ).filter(F.col("rank") <= top_terms)
    return _rank_within_group(distances, "pair").union(distinctive_terms)


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate on ``lang`` and ``body``, storing the count ``n`` per ``source`` in ``copies``.

    Hashes are counted first, so that only candidate duplicates have their text shuffled.
    """
    text_hash = F.xxhash64("lang", "body")
    duplicate_hashes = materialize(
        rows.groupBy(text_hash.alias("hash")).count().filter("count > 1")
    )
    bloom_filter = BloomFilter.of(duplicate_hashes, F.col("hash"))
    candidates, unique_rows = (
        bloom_filter.split(rows, text_hash, "page")
        if bloom_filter
        else (rows, rows.limit(0))
    )

    dedup_keys = ["lang", "digest"]
    candidates = candidates.withColumn("digest", F.unhex(F.sha2("body", 256)))
    copy_counts = (
        candidates.groupBy(*dedup_keys, "source")
        .agg(F.count("*").alias("n"))
        .groupBy(*dedup_keys)
        .agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    )
    deduplicated = (
        candidates.drop("source")
        .dropDuplicates(dedup_keys)
        .join(copy_counts, dedup_keys)
    )
    single_copy = F.array(F.struct("source", F.lit(1).cast("long").alias("n")))
    return deduplicated.select("lang", "body", "copies").union(
        unique_rows.select("lang", "body", single_copy)
    )


def count_frequent_terms(deduplicated: DataFrame, min_documents: int) -> DataFrame:
    """Return per-source ``count`` and ``lang_count`` for terms that meet ``min_documents``."""
    prepare_workers(deduplicated.sparkSession)
    term_window = Window.partitionBy("term", "lang")
    return (
        deduplicated.mapInArrow(_count_partition_terms, _TERM_COUNTS_SCHEMA)
        .withColumn("documents", F.sum("documents").over(term_window))
        .filter(F.col("documents") >= min_documents)
        .select("term", "lang", F.inline(F.arrays_zip("sources", "counts")))
        .groupBy("term", "lang", F.col("sources").alias("source"))
        .agg(F.sum("counts").alias("count"))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("term", F.col("term").cast("string"))
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        sizes = pc.binary_length(batch["body"]).to_numpy().astype(np.int64)
        for chunk in chunk_by_size(
            sizes * pc.list_value_length(batch["copies"]).to_numpy()
        ):
            buffer.append(_weighted_term_counts(batch[chunk]))
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                yield from _merge_counts_by_term(buffer)
                buffer = []
    if buffer:
        yield from _merge_counts_by_term(buffer)


def _weighted_term_counts(batch: pa.RecordBatch) -> pa.Table:
    """Count documents and occurrences per language, source and term, weighted by copy count."""
    term_counts = LETTERS.count(batch["body"])
    copies = batch["copies"].flatten()
    text_indices = pc.list_parent_indices(batch["copies"]).to_numpy()
    langs = batch["lang"].take(text_indices)
    sources = copies.field("source")
    codes = [
        pc.dictionary_encode(names).indices.to_numpy() for names in (langs, sources)
    ]
    _, group_first_indices, group_ids = np.unique(
        codes, axis=1, return_index=True, return_inverse=True
    )

    starts, stops = (
        term_counts.text.searchsorted(text_indices, side) for side in ("left", "right")
    )
    entry_indices = ragged_range(starts, stops - starts)
    copy_indices = np.repeat(np.arange(len(copies)), stops - starts)
    encoded_keys = pc.dictionary_encode(
        pa.array(group_ids[copy_indices] << 32 | term_counts.term[entry_indices])
    )
    key_indices = encoded_keys.indices.to_numpy()
    weights = copies.field("n").to_numpy()[copy_indices]
    doc_freqs, term_freqs = np.zeros((2, len(encoded_keys.dictionary)), np.int64)
    np.add.at(doc_freqs, key_indices, weights)
    np.add.at(term_freqs, key_indices, weights * term_counts.count[entry_indices])
    key_group_ids, key_term_ids = np.divmod(encoded_keys.dictionary.to_numpy(), 1 << 32)
    return pa.table(
        {
            "lang": langs.take(group_first_indices[key_group_ids]),
            "term": term_counts.vocabulary.take(key_term_ids),
            "source": sources.take(group_first_indices[key_group_ids]),
            "documents": doc_freqs,
            "count": term_freqs,
        }
    )


def _merge_counts_by_term(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_source = pa.concat_tables(partial_counts).group_by(
        ["lang", "term", "source"], use_threads=False
    )
    source_counts = by_source.aggregate([("documents", "sum"), ("count", "sum")])
    by_term = source_counts.group_by(["lang", "term"], use_threads=False)
    term_counts = by_term.aggregate(
        [("documents_sum", "sum"), ("source", "list"), ("count_sum", "list")]
    )
    column_names = ["lang", "term", "documents", "sources", "counts"]
    return term_counts.rename_columns(column_names).to_batches(max_chunksize=1 << 15)


def _group_totals(rows: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each group's ``total`` count, with its language's ``lang_total`` and ``n_terms``."""
    source_totals = term_counts.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("count").alias("total")
    )
    lang_totals = term_counts.groupBy("lang").agg(
        F.sum("count").alias("lang_total"), F.count_distinct("term").alias("n_terms")
    )
    n_cells = F.col("n_terms") * F.count("*").over(Window.partitionBy("lang"))
    return (
        rows.select(*_GROUP_COLUMNS)
        .distinct()
        .join(source_totals, _GROUP_COLUMNS, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
        .withColumn("n_buckets", F.floor(n_cells / CELLS_PER_BUCKET) + 1)
    )


def _pair_distances(term_probs: DataFrame, baseline_probs: DataFrame) -> DataFrame:
    """Compute the L1 distance between each ``source`` and ``item``, summed over term buckets."""
    term_rows = term_probs.withColumn("bucket", F.pmod(F.xxhash64("term"), "n_buckets"))
    baseline_rows = baseline_probs.withColumn(
        "bucket", F.explode(F.expr("sequence(0, n_buckets - 1)"))
    )
    columns = [*_GROUP_COLUMNS, "bucket", "share"]
    source_a = F.least("source", "item")
    source_b = F.greatest("source", "item")
    distances = (
        term_rows.select(*columns, "term")
        .union(baseline_rows.select(*columns, F.lit(None)))
        .groupBy("lang", "bucket")
        .applyInArrow(_compute_partial_distances, _PAIR_DISTANCE_SCHEMA)
        .groupBy("lang", source_a.alias("one"), source_b.alias("other"))
        .agg(F.expr("sum(twice) div 2").alias("value"))
    )
    return distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _compute_partial_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one bucket's partial distance for each ordered pair of sources.

    The two directions of a pair sum to twice its distance. A term used by both sources is counted
    once in each direction, so a term used by only one is weighted double. A row with a null term
    holds the source's baseline: its smoothed probability for a count of zero.
    """
    bucket = pa.Table.from_batches(batches)
    baseline_rows = (
        bucket.filter(pc.field("term").is_null()).combine_chunks().to_batches()[0]
    )
    term_rows = bucket.filter(pc.field("term").is_valid())
    baselines = baseline_rows["share"].to_numpy()
    terms = pc.unique(term_rows["term"])
    cell_indices = pc.index_in(term_rows["term"], terms), pc.index_in(
        term_rows["source"], baseline_rows["source"]
    )
    cell_indices = tuple(index.to_numpy() for index in cell_indices)
    probs = np.tile(baselines, (len(terms), 1))
    is_observed = np.zeros((len(terms), len(baselines)), bool)
    probs[cell_indices], is_observed[cell_indices] = term_rows["share"].to_numpy(), True
    for source_index, source_name in enumerate(baseline_rows["source"]):
        in_source = is_observed[:, source_index]
        baseline_diffs = np.abs(baselines - baselines[source_index])
        corrections = (
            np.abs(probs[in_source] - probs[in_source, source_index, None])
            - baseline_diffs
        )
        partial_distances = len(terms) * baseline_diffs + (
            corrections * (2 - is_observed[in_source])
        ).sum(axis=0)
        columns = [
            baseline_rows["lang"],
            pa.repeat(source_name, len(baselines)),
            baseline_rows["source"],
            partial_distances,
        ]
        is_other_source = np.arange(len(baselines)) != source_index
        yield pa.record_batch(columns, ["lang", "source", "item", "twice"]).filter(
            is_other_source
        )


def _rank_within_group(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return rows.select(
        *_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
