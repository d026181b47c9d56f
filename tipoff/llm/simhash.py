"""Near-duplicate detection using SimHash fingerprints and one-wildcard segment signatures."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tipoff.llm.batches import make_row_udf
from tipoff.llm.components import connected_components
from tipoff.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    temp_column_name,
    utf8_bytes,
)
from tipoff.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4
HOT_BUCKET_THRESHOLD = 32


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labelled with its smallest id (null if all ids are null). Text shorter than a shingle counts
    as one shingle. Null or blank text has fingerprint zero and is linked like any other. Rows with
    the same id are each clustered by their own text, which is never truncated. Other columns are
    ignored, so their names cannot collide. Empty input gives no rows.
    """
    return _assign_clusters(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), FINGERPRINT_BITS // 4, "0").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster from ``cluster_near_duplicates``.

    Ties on id are broken by the text hash, then by the other columns. Retained rows are returned
    unchanged, regardless of their column names.
    """
    is_canonical = _canonical_sort_key().eqNullSafe(F.col("keeper")).alias("is_keeper")
    duplicate_keys = materialize(
        _assign_clusters(docs, shingle_words, max_distance)
        .groupBy(*ROW_KEY, is_canonical)
        .count()
        .filter(~F.col("is_keeper") | (F.col("count") > 1))
    )
    temp_column = temp_column_name(docs)
    flagged = join_by_row_key(docs, duplicate_keys, temp_column)
    unique_canonical_rows = flagged.filter(F.col(temp_column).isNull()).drop(
        temp_column
    )
    if duplicate_keys.filter("is_keeper").isEmpty():
        return unique_canonical_rows
    row = F.struct("*").dropFields(temp_column)
    deduplicated_canonical_rows = (
        flagged.filter(F.col(temp_column)["is_keeper"])
        .select(F.col(temp_column).alias("key"), row.alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unique_canonical_rows.union(deduplicated_canonical_rows.select("row.*"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find all pairs ``a < b`` of the distinct longs in ``bits`` within ``max_distance`` bits.

    Of ``max_distance // 2 + 1`` segments, one must differ in at most one bit, so the pair shares a
    variant of that segment with one bit masked. Candidates come from an equi-join on the variants
    and are then verified by Hamming distance.

    To limit skew, a hot bucket (a segment value shared by more than ``hot_bucket_threshold``
    fingerprints) appears on only one side of that join, so no variant matches more than twice that
    many others. Pairs with both sides in hot buckets are found by ``_meet_in_the_middle_pairs``.

    Variants are never broadcast, because the planner's size estimate ignores the explode.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    n_segments = max_distance // 2 + 1
    spans = [
        range(
            FINGERPRINT_BITS * i // n_segments, FINGERPRINT_BITS * (i + 1) // n_segments
        )
        for i in range(n_segments)
    ]
    segments = _explode_segments(fingerprints, spans)
    bucket_sizes = segments.groupBy("low", "value").count()
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("count") > hot_bucket_threshold)
    )
    segments = materialize(segments.join(hot_buckets, ["low", "value"], "left"))
    is_hot = F.col("count").isNotNull()

    probes = _explode_masked_variants(segments, "a")
    index = _explode_masked_variants(segments.filter(~is_hot), "b")
    join_condition = "a_blank = b_blank AND a & ({0})[a_blank] = b & ({0})[b_blank]"
    hamming_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    candidates = probes.join(
        index.hint("merge"), F.expr(join_condition.format(_variant_masks(spans)))
    )
    sparse_pairs = candidates.filter(hamming_distance.between(1, max_distance))
    dense_pairs = _meet_in_the_middle_pairs(
        segments.filter(is_hot).select("bits").distinct(), max_distance
    )
    pairs = sparse_pairs.select("a", "b").union(dense_pairs)
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def fingerprint(shingle_words: int, body: bytes) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = body.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in offsets)))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint ``bits``, with the key of its cluster's canonical row.

    The joined tables grow with the corpus and are never broadcast. The planner would estimate from
    their compressed size, and the driver would build hash tables several times larger.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words), "long"
    )
    fingerprints = materialize(
        docs.select(*row_key(), simhash_udf(utf8_bytes()).alias("bits"))
    )
    # Collapse all rows with the same fingerprint into a single graph node.
    nodes = materialize(
        fingerprints.groupBy("bits").agg(F.min(_canonical_sort_key()).alias("senior"))
    )
    components = connected_components(
        find_near_duplicate_pairs(nodes.select("bits"), max_distance)
    )
    members = materialize(
        nodes.join(
            components.toDF("bits", "root").hint("merge"), "bits", "left"
        ).withColumn("root", F.coalesce("root", "bits"))
    )
    canonical_keys = materialize(
        members.groupBy("root").agg(F.min("senior").alias("keeper"))
    )
    clusters = members.join(canonical_keys.hint("merge"), "root").select(
        "bits", "keeper"
    )
    return fingerprints.join(clusters.hint("merge"), "bits")


def _canonical_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)


def _bitmask_literal(bits: Iterable[int]) -> str:
    """Return the SQL literal for a long with the given bits set."""
    mask = sum(1 << bit for bit in bits)
    return f"{mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)}L"


def _explode_segments(fingerprints: DataFrame, spans: Sequence[range]) -> DataFrame:
    """Emit a row per fingerprint segment, with bits ``low`` to ``high`` unshifted in ``value``."""
    segments = (
        f"struct({span[0]} AS low, {span[-1]} AS high, bits & {_bitmask_literal(span)} AS value)"
        for span in spans
    )
    return fingerprints.selectExpr("bits", f"inline(array({', '.join(segments)}))")


def _explode_masked_variants(segments: DataFrame, side: str) -> DataFrame:
    """Emit a (fingerprint, masked bit) row per variant. Its value is derived, not shuffled."""
    return segments.selectExpr(
        f"bits AS {side}", f"explode(sequence(low, high)) AS {side}_blank"
    )


def _variant_masks(spans: Sequence[range]) -> str:
    """Build a SQL array that holds, for each bit, a mask of the other bits in its segment."""
    return f"array({', '.join(_bitmask_literal(set(span) - {bit}) for span in spans for bit in span)})"


def _meet_in_the_middle_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs that reach a common value when each flips up to half of ``max_distance`` bits.

    There are no false positives, and the number of fingerprints per join key is bounded by the
    number of flip masks, so the work is linear regardless of bucket density.
    """

    def explode_neighbours(side: str, radius: int) -> DataFrame:
        flip_masks = (
            _bitmask_literal(bits)
            for n in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n)
        )
        exploded = fingerprints.selectExpr(
            "bits", f"explode(array({', '.join(flip_masks)})) AS flip"
        )
        return exploded.selectExpr(f"bits AS {side}", "bits ^ flip AS halfway")

    left_radius = max_distance // 2
    right_radius = (max_distance + 1) // 2
    matches = explode_neighbours("a", left_radius).join(
        explode_neighbours("b", right_radius).hint("merge"), "halfway"
    )
    return matches.filter("a < b").select("a", "b")
