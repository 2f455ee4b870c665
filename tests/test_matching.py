"""Rows that a join cannot match are left out before it, and no others."""

import pytest
from pyspark.sql import functions as F

from parcelcast.operators.joins import left_join_splitting_hot_keys, sales_with_properties
from parcelcast.operators.matching import with_possible_match


@pytest.mark.parametrize("sold", [0, 3, 5_000])
def test_keeps_every_match_and_few_others(spark, sold):
    homes = spark.range(-20_000, 40_000).select(F.col("id").alias("home"), F.lit("x").alias("other"))
    sales = spark.range(sold).select((F.col("id") * 7 - 11).alias("parcel")).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    kept = {row.home for row in with_possible_match(homes, "home", sales, "parcel").collect()}
    matched = {i * 7 - 11 for i in range(sold)}
    assert matched <= kept and len(kept - matched) < 6_000


def test_repeated_and_text_keys(spark):
    homes = spark.createDataFrame([("é",), ("é",), (None,), ("b",)], "home string")
    sales = spark.createDataFrame([("é",), ("é",)], "parcel string")
    assert [row.home for row in with_possible_match(homes, "home", sales, "parcel").collect()] == ["é", "é"]


def test_joins_move_only_homes_that_can_have_sales(spark):
    homes = spark.range(1_000).select(F.col("id").alias("id_parcel"), F.lit("gas").alias("heating"))
    sales = spark.createDataFrame([(5, 0.5, "2016-01-02")], "parcel_id bigint, logerror double, transaction_date string")
    inner = sales_with_properties(homes, sales)
    left = left_join_splitting_hot_keys(sales, homes, "parcel_id", "id_parcel")
    for joined in (inner, left):
        assert joined.count() == 1
        assert "_bucket" in joined._jdf.queryExecution().optimizedPlan().toString()
