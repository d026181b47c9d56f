"""Tests that the number of hash buckets scales with table size."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tipoff.sources import partitioned
from tipoff.sources.partitioned import HashBuckets, PartitionedTable


@pytest.fixture
def table(folder, monkeypatch):
    monkeypatch.setattr(partitioned, "MIN_BUCKETS", 2)
    monkeypatch.setattr(partitioned, "BUCKET_ROWS", 50)
    return PartitionedTable(folder, ["game_id"], HashBuckets(["game_id"]))


def games(spark, start, stop, points=0):
    return spark.range(start, stop, numPartitions=2).selectExpr(
        "id game_id", f"{points} points"
    )


def input_file_bytes(df):
    return sum(
        Path(unquote(urlparse(file).path)).stat().st_size for file in df.inputFiles()
    )


def test_small_batch_lookup_prunes_most_of_large_table(spark, table, many_partitions):
    table.replace(games(spark, 0, 25_000))
    batch_df = games(spark, 7_000, 7_100)
    pruned_df = table.read(table.partitions_of(batch_df))
    total_bytes = sum(
        file.stat().st_size for file in Path(table.folder.path).rglob("*.parquet")
    )
    assert pruned_df.join(batch_df, "game_id").count() == 100
    assert input_file_bytes(pruned_df) < total_bytes / 5


def test_upsert_increases_bucket_count_when_buckets_are_full(spark, table):
    table.replace(games(spark, 0, 0))
    table.upsert(games(spark, 0, 0))
    table.upsert(games(spark, 0, 90, points=1))
    snapshot_df = table.read()
    assert table.partitions() == {0, 1}

    table.upsert(games(spark, 80, 170, points=2), delete=F.col("game_id") < 85)
    expected = dict.fromkeys(range(80), 1) | dict.fromkeys(range(85, 170), 2)
    assert table.partitions() == {0, 1, 2, 3}
    assert sorted(table.read().collect()) == list(expected.items())
    assert (99, 2) in table.read(table.partitions_of(games(spark, 99, 100))).collect()
    assert snapshot_df.count() == 90


def test_hot_key_does_not_trigger_repeated_table_rewrites(spark, table):
    skewed_table = PartitionedTable(table.folder, ["game_id"], HashBuckets(["points"]))
    skewed_table.replace(games(spark, 0, 1_000))
    for start in (1_000, 1_200):
        skewed_table.upsert(games(spark, start, start + 200))
    assert len(skewed_table.partitions()) == len(table.folder.glob("*-full")) == 1
    assert skewed_table.read().count() == 1_400


def test_interruption_before_rebucketing_does_not_lose_data(spark, table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    table.replace(games(spark, 0, 10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", raise_interrupted)
        table.upsert(games(spark, 10, 149))
    assert table.read().count() == 149 and len(table.partitions()) == 2
    table.upsert(games(spark, 149, 150))
    assert table.read().count() == 150 and len(table.partitions()) == 3
