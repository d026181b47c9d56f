"""Tests for joining results back to their documents, with broadcast and shuffle joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tipoff.llm import sieve
from tipoff.llm.frames import join_by_row_key, row_key, prefiltered_join


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df, key = spark.range(100_000), F.xxhash64("id")
    candidate_df, rejected_df = sieve.BloomFilter.of(
        df.filter("id % 10 = 0"), key
    ).split(df, key, "spare")
    ids = [row.id for row in candidate_df.collect()]
    assert set(range(0, 100_000, 10)) <= set(ids) and len(ids) < 12_000
    assert rejected_df.count() == 100_000 - len(ids)


def test_bloom_filter_does_not_exceed_max_bits(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BITS", 1 << 14)
    pages = sieve.BloomFilter.of(spark.range(1 << 14), F.xxhash64("id")).pages.collect()
    assert sum(64 * len(page.words) for page in pages) == 1 << 14
    assert sieve.BloomFilter.of(spark.range(1 << 15), F.xxhash64("id")) is None


@pytest.mark.parametrize("max_bits", [sieve.MAX_BITS, 8, 0])
def test_prefiltered_join_matches_inner_join(
    documents, either_join, monkeypatch, max_bits
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    docs = with_conflicting_columns(
        documents([*enumerate(COMMON_EDGE_CASE_TEXTS), (None, "one"), (5, "other")])
    )
    right_df = documents(
        [(0, 1), (5, 1), (5, 2), (99, 1), (None, 1)], "doc_id int, fact int"
    )
    joined = prefiltered_join(docs, right_df, "doc_id").collect()
    assert (
        Counter(joined) == Counter(docs.join(right_df, "doc_id").collect())
        and len(joined) == 5
    )


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_bloom_filter_is_applied_before_shuffle(spark, either_join, capsys):
    prefiltered_join(spark.range(1000), spark.range(10), "id").explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin") < plan.index("Exchange hash") < plan.index("getbit")
    )


@pytest.mark.parametrize("max_bits", [sieve.MAX_BITS, 8, 0])
def test_join_by_row_key_enriches_only_matching_rows(
    documents, either_join, monkeypatch, max_bits
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    rows = [
        *enumerate(COMMON_EDGE_CASE_TEXTS),
        (None, "one"),
        (None, "none"),
        (5, "one"),
        (5, "other"),
    ]
    docs = with_conflicting_columns(documents(rows))
    lookup_df = (
        docs.filter("text = 'one'")
        .select(*row_key(), F.lit(7).alias("fact"))
        .distinct()
    )
    result_df = join_by_row_key(docs, lookup_df, "found")
    actual = Counter(
        map(tuple, result_df.select("doc_id", "text", "found.fact").collect())
    )
    assert actual == Counter(
        (i, text, 7 if text == "one" else None) for i, text in rows
    )
    assert result_df.columns == [*docs.columns, "found"]
    assert_columns_preserved(result_df)
