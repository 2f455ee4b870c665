"""Rows for training are costly to prepare, so they are computed once."""

from pyspark.sql import functions as F

from parcelcast.operators.partitioning import kept_for_training


def test_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        computed.add(1)
        return value

    rows = kept_for_training(spark.range(100).select(counted("id").alias("value")))
    assert rows.count() == 100 and computed.value == 100
    rows.unpersist()
