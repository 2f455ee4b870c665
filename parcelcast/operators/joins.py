"""Joining sales to the attributes of the sold parcel.

Both joins are plain equi-joins on the parcel number. Catalyst chooses a
broadcast hash join when one side is small and a sort-merge join otherwise; with
adaptive execution a hot parcel is split across tasks instead of landing in one.
Property rows of parcels without a sale are left out before they are moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.functions import month_of_year, year_month
from parcelcast.operators.matching import with_possible_match
from parcelcast.schema import PRUNED_BY_NAME


def sales_with_properties(
    properties: DataFrame, transactions: DataFrame, key: str = "id_parcel",
    sale_key: str = "parcel_id",
) -> DataFrame:
    """Inner join: one row per (property row, sale) with the same parcel.

    Repeated rows on either side multiply; unsold parcels and sales of unknown
    parcels give no rows. Columns: all property columns, then ``transac`` (the
    sale's year-month text) and ``logerror``.
    """
    sales = transactions.select(
        F.col(sale_key).alias("_sale_key"),
        year_month("transaction_date").alias("transac"),
        "logerror",
    )
    properties = with_possible_match(properties, key, sales, "_sale_key")
    joined = properties.join(sales, properties[key] == sales["_sale_key"], "inner")
    return joined.select(*[properties[c] for c in properties.columns], "transac", "logerror")


def sales_left_properties(
    transactions: DataFrame, properties: DataFrame, attributes=None,
    key: str = "id_parcel", sale_key: str = "parcel_id",
) -> DataFrame:
    """Left join: every sale, with its parcel's attributes or nulls when unknown.

    The sale keeps its own parcel number, which is never filled. Columns:
    ``parcel_id``, ``logerror``, ``transac`` (month of the sale as two
    characters), then the attributes.
    """
    attributes = attributes or [c for c in PRUNED_BY_NAME if c != key]
    props = properties.select(F.col(key).alias("_prop_key"), *attributes)
    sales = transactions.select(
        F.col(sale_key).alias("parcel_id"), "logerror",
        month_of_year("transaction_date").alias("transac"),
        *[c for c in transactions.columns if c not in (sale_key, "logerror")],
    )
    joined = left_join_splitting_hot_keys(sales, props, "parcel_id", "_prop_key")
    return joined.drop("_prop_key")


def hot_keys(df: DataFrame, key: str, partitions: int) -> tuple[dict, int]:
    """Keys holding more than one partition's fair share of the rows, and that share.

    Returns ({key: row count}, share). At most ``partitions`` keys can each hold more
    than 1/partitions of the rows, so the result is bounded by the partition count,
    never by the data. Without a hot key this costs one aggregation job.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stats = counts.agg(F.sum("_n").alias("total"), F.max("_n").alias("top")).first()
    share = max(1, (stats["total"] or 0) // max(1, partitions))
    if (stats["top"] or 0) <= share:
        return {}, share
    return {r[key]: r["_n"] for r in counts.where(F.col("_n") > share).collect()}, share


def left_join_splitting_hot_keys(left: DataFrame, right: DataFrame, left_key: str,
                                 right_key: str, partitions: int | None = None,
                                 seed: int = 17) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on equal keys, with hot right-side keys split across tasks.

    Adaptive execution splits a skewed partition only on the preserved side of an
    outer join, so a key holding a large share of ``right`` (for example a group of
    copied rows) would be joined in one task. Such keys are salted: their right rows
    are spread over buckets of about a fair share each, and the left rows with that
    key are repeated once per bucket. A hot key has right rows by definition, so its
    part is an inner join; all other keys take the ordinary left join.
    """
    spark = left.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    right = with_possible_match(right, right_key, left, left_key)
    hot, share = hot_keys(right, right_key, partitions)
    if not hot:
        return left.join(right, left[left_key] == right[right_key], "left")
    keys = list(hot)
    buckets = F.create_map(*[F.lit(x) for k in keys for x in (k, -(-hot[k] // share))])
    is_hot_left = F.coalesce(F.col(left_key).isin(keys), F.lit(False))
    is_hot_right = F.coalesce(F.col(right_key).isin(keys), F.lit(False))

    cold = left.where(~is_hot_left).join(right.where(~is_hot_right),
                                         F.col(left_key) == F.col(right_key), "left")
    left_hot = left.where(is_hot_left).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.element_at(buckets, F.col(left_key)) - 1)))
    right_hot = right.where(is_hot_right).withColumn(
        "_salt", (F.rand(seed) * F.element_at(buckets, F.col(right_key))).cast("int"))
    hot_part = left_hot.join(right_hot.withColumnRenamed("_salt", "_salt_r"),
                             (F.col(left_key) == F.col(right_key))
                             & (F.col("_salt") == F.col("_salt_r")), "inner")
    return cold.unionByName(hot_part.drop("_salt", "_salt_r"))
