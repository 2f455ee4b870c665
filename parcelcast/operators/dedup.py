"""Exact removal of repeated rows, shuffling only the rows that can repeat.

``distinct()`` shuffles every row of a table and hashes all of its columns. Two
rows can only be equal if their key is equal, so rows whose key occurs once pass
through untouched; only rows of repeated keys go through ``distinct()``. The
repeated keys are found with a one-column aggregation and broadcast to the scan
when their measured size allows it; otherwise the plain ``distinct()`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes per broadcast key besides the key itself (hash-table slot and row header).
_KEY_OVERHEAD = 32


def distinct_rows(df: DataFrame, key: str, max_broadcast_bytes: int = 64 * 1024 * 1024,
                  key_bytes: int = 8) -> DataFrame:
    """The distinct rows of ``df``, using ``key`` to leave rows of unique keys unshuffled."""
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key))
    count = repeated.count()
    if count * (key_bytes + _KEY_OVERHEAD) > max_broadcast_bytes:
        return df.distinct()
    keys = F.broadcast(repeated)
    once = df.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    many = df.join(keys, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return once.unionByName(many.distinct())
