"""Repeatable train/test split keyed on row values.

``randomSplit`` depends on partitioning and row order. Hashing the row's own
values with a seed gives the same side to a row wherever and whenever it is
processed, with no shuffle and no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 100_000


def side_of(cols: Sequence[str], fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' or 'test' for a row, from a seeded hash of the listed columns."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be within 0 and 1, got {fraction}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_BUCKETS))
    return F.when(bucket < F.lit(int(round(fraction * _BUCKETS))), F.lit("train")).otherwise(
        F.lit("test")
    )


def keyed_split(
    df: DataFrame, fraction: float = 0.7, seed: int = 42, cols: Sequence[str] | None = None,
    side_col: str = "side",
) -> DataFrame:
    """Label every row with its side; rows equal in ``cols`` share a side."""
    return df.withColumn(side_col, side_of(cols or df.columns, fraction, seed))
