"""Size check for deciding whether a lookup table can be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_BROADCAST_BYTES = 128 << 20

_CELL_BYTES, _HASH_ENTRY_BYTES = 8, 64


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized numeric table fits in ``MAX_BROADCAST_BYTES`` as a hash table.

    Always False if broadcast joins are disabled in the session.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = _CELL_BYTES * len(df.columns) + _HASH_ENTRY_BYTES
    return df.count() * row_bytes <= MAX_BROADCAST_BYTES
