"""Tests for the byte limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from tipoff.llm.batches import MAX_BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, prepare_workers


def test_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    prepare_workers(spark)
    texts_df = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000 + int(id))")
    batch_sizes = [
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) > 40e6 and max(batch_sizes) < MAX_BATCH_BYTES + 1.1e6


def test_preserves_configured_batch_size_limit(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, "1m")
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
