"""Partitioning for training.

Bootstrap samples and split candidates depend on which rows share a partition and in what
order. Placing rows by their content makes a model depend on the rows and the seed alone,
not on the number of cores or on how the input happened to be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PARTITIONS = 32
ROWS_PER_PARTITION = 500_000
#: Fewer copies of a row than this never make a partition too large.
LEAST_COPIES_DEALT = 1_000


def kept_for_training(df: DataFrame) -> DataFrame:
    """``spread_for_training``, kept until ``unpersist``; the given rows are computed only once."""
    rows = df.persist()
    try:
        spread = spread_for_training(rows).persist()
        spread.count()
    finally:
        rows.unpersist()
    return spread


def spread_for_training(df: DataFrame) -> DataFrame:
    """The rows, placed and ordered by a hash of their content.

    The number of partitions follows from the number of rows. A row with more copies than half a
    partition holds is dealt out evenly: neighbouring partitions get its first, second, third copy
    and so on, so the copies still lie where the rows alone put them.
    """
    content = F.xxhash64(*[F.col(c) for c in df.columns])
    copies = df.groupBy(content.alias("content")).agg(F.count(F.lit(1)).alias("copies"))
    rows, most = copies.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.max("copies"), F.lit(0))).first()
    partitions = max(LEAST_PARTITIONS, -(-rows // ROWS_PER_PARTITION))
    limit = max(LEAST_COPIES_DEALT, rows // (2 * partitions))
    if most <= limit:
        return df.repartition(partitions, content).sortWithinPartitions(content)

    # At most twice as many contents as partitions have that many copies.
    frequent = [r.content for r in copies.where(F.col("copies") > limit).collect()]
    hot = content.isin(frequent)
    first = F.pmod(content, F.lit(partitions)).cast("int")
    dealt = (df.where(hot).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
             .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
             .withColumn("_to", F.pmod(first + F.col("_turn"), F.lit(partitions)))
             .withColumn("_copies", F.floor((F.col("_copies") - F.col("_turn") + partitions - 1) / partitions))
             .where("_copies > 0").drop("_turn"))
    others = df.where(~hot).withColumn("_copies", F.lit(1).cast("bigint")).withColumn("_to", first)
    placed = others.unionByName(dealt).repartitionById(partitions, "_to")
    placed = placed.withColumn("_copies", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    return placed.drop("_copies", "_to").sortWithinPartitions(content)
