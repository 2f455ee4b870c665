"""How well the sold homes, from which the models learn, represent all homes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions import nan_to_null
from parcelcast.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES
from parcelcast.sources.tables import properties, transactions


def _share(missing: Column, of: Column) -> Column:
    return F.when(of > 0, missing / of)


def training_coverage(props: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per model attribute: how often it is missing, and how many homes have values unknown to training.

    Columns: attribute, sold_missing_share, all_missing_share (null for a group without rows) and
    unseen_homes. Sold homes are property rows whose parcel has a sale with a label, each counted once.
    A category is unseen if no sold home has it, a number if it lies outside the range of sold homes.
    Null and NaN are missing; empty text is a value.

    Numbers need one pass for the ranges and counts. Texts are counted by value first, so the second
    shuffle has one row for each different value.
    """
    sold = sales.where("logerror is not null").select(F.col("parcel_id").alias("parcel")).distinct()
    homes = props.select("id_parcel", *CATEGORY_COLUMNS, *NUMERIC_FEATURES)
    homes = homes.join(sold, F.col("id_parcel") == F.col("parcel"), "left").withColumn("sold", F.col("parcel").isNotNull())

    present = {c: nan_to_null(c) for c in NUMERIC_FEATURES}
    ranges = homes.where("sold").agg(*[F.struct(F.min(v).alias("low"), F.max(v).alias("high")).alias(c) for c, v in present.items()]).first()

    def unseen(name: str) -> Column:
        low, high = ranges[name]
        return present[name].isNotNull() if low is None else (present[name] < low) | (present[name] > high)

    attributes = [F.struct(F.lit(c).alias("attribute"), F.count_if(v.isNull() & F.col("sold")).alias("sold_missing"),
                           F.count_if(v.isNull()).alias("all_missing"), F.count_if(unseen(c)).alias("unseen_homes"),
                           F.count_if("sold").alias("sold"), F.count("*").alias("homes")) for c, v in present.items()]
    numbers = homes.agg(F.array(*attributes).alias("a")).select(F.inline("a"))

    cells = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
    values = homes.select("sold", F.inline(cells)).groupBy("attribute", "value").agg(
        F.count_if("sold").alias("sold"), F.count("*").alias("homes"))
    missing, absent = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("sold") == 0)
    total = lambda which, count: F.coalesce(F.sum(F.when(which, F.col(count))), F.lit(0))
    texts = values.groupBy("attribute").agg(
        total(missing, "sold").alias("sold_missing"), total(missing, "homes").alias("all_missing"),
        total(absent, "homes").alias("unseen_homes"), F.sum("sold").alias("sold"), F.sum("homes").alias("homes"))
    names = homes.sparkSession.createDataFrame([(c,) for c in CATEGORY_COLUMNS], "attribute string")
    texts = names.join(texts, "attribute", "left").fillna(0)
    return texts.unionByName(numbers).select(
        "attribute", _share(F.col("sold_missing"), F.col("sold")).alias("sold_missing_share"),
        _share(F.col("all_missing"), F.col("homes")).alias("all_missing_share"), "unseen_homes")


def run_training_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unseen values of each model attribute, sold homes against all homes."""
    return training_coverage(properties(spark, tables_dir), transactions(spark, tables_dir))


# ---- reference SQL (DuckDB, over views named after the tables) -----------------------

def _attribute_select(name: str, number: bool) -> str:
    gap = f"({name} IS NULL" + (f" OR isnan({name}))" if number else ")")
    new = (f"({name} < (SELECT min({name}) FROM h WHERE sold AND NOT {gap}) OR {name} > (SELECT max({name}) FROM h WHERE sold AND NOT {gap})"
           f" OR NOT EXISTS (SELECT 1 FROM h WHERE sold AND NOT {gap}))" if number
           else f"{name} NOT IN (SELECT {name} FROM h WHERE sold AND {name} IS NOT NULL)")
    return (f"SELECT '{name}' AS attribute, count(*) FILTER (sold AND {gap}) / nullif(count(*) FILTER (sold), 0) AS sold_missing_share, "
            f"count(*) FILTER ({gap}) / nullif(count(*), 0) AS all_missing_share, count(*) FILTER (NOT {gap} AND {new}) AS unseen_homes FROM h")


TRAINING_COVERAGE_SQL = (
    "WITH h AS (SELECT *, id_parcel IN (SELECT parcel_id FROM transactions WHERE logerror IS NOT NULL) AS sold FROM properties) "
    + " UNION ALL ".join([_attribute_select(c, False) for c in CATEGORY_COLUMNS] + [_attribute_select(c, True) for c in NUMERIC_FEATURES]))
