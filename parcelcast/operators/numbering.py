"""Dense numbering of a table in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted in parallel and each task numbers its
own rows. The row count of each partition (one number per partition, so bounded
by the partition count, never by the data) gives each partition's offset, which
turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_in_order(
    df: DataFrame, order_by: Sequence[str], out_col: str, start: int = 0,
) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order_by`` (ties in any order).

    The ordered rows are checkpointed to the shared checkpoint folder, so the count
    and the numbering passes see the same partitioning even if a task is re-run.
    """
    from parcelcast.workspace import shared_root

    shared_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    sizes = dict(ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    parts = sorted(sizes)
    starts = [0, *accumulate(sizes[p] for p in parts)][:-1]
    offsets = F.create_map(*[F.lit(x) for p, o in zip(parts, starts) for x in (p, o)]) \
        if parts else F.create_map().cast("map<int,bigint>")
    position = F.element_at(offsets, F.col("_part")) + F.col("_pos") + F.lit(start)
    return ordered.withColumn(out_col, position.cast("int")).drop("_part", "_pos")
