"""Column projections: dropping, selecting and setting columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_by_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns and keep the others in their order."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[c for c in df.columns if c not in set(names)])


def drop_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Remove columns by 0-based position and keep the others in their order."""
    width = len(df.columns)
    bad = [p for p in positions if not 0 <= p < width]
    if bad:
        raise ValueError(f"positions outside 0..{width - 1}: {bad}")
    dropped = set(positions)
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if i not in dropped])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project the named columns in the requested order."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*names)


def set_constant(df: DataFrame, name: str, value, first: bool = False) -> DataFrame:
    """Add or overwrite a column with a literal value.

    With ``first`` the column is placed before all others; an existing column of
    the same name is replaced rather than duplicated.
    """
    others = [c for c in df.columns if c != name]
    if first:
        return df.select(F.lit(value).alias(name), *others)
    return df.withColumn(name, F.lit(value))


def check_month(month: int) -> int:
    """Refuse a month outside 1 to 12."""
    if isinstance(month, bool) or not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"month must be an integer from 1 to 12, got {month!r}")
    return month


def smallest_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the smallest ``key`` (nulls excluded), sorted; any rows may fill a tie.

    Sorting the whole table to keep n rows is avoided whatever the sink: the n
    smallest keys are found first (a top-n of one column, n values to the
    driver), then only rows below the cut are read (a filter the scan can push
    down) plus, without sorting, as many rows at the cut as are still missing.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    keys = [r[0] for r in df.select(key).where(F.col(key).isNotNull())
            .orderBy(key).limit(n).collect()] if n else []
    if not keys:
        return df.limit(0)
    cut = keys[-1]
    below = sum(1 for k in keys if k < cut)
    head = df.where(F.col(key) < F.lit(cut))
    ties = df.where(F.col(key) == F.lit(cut)).limit(n - below)
    return head.unionByName(ties).orderBy(key)
