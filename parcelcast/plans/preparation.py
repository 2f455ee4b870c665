"""Preparing property and sale tables: pruning, filling, encoding and joining."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions import month_of_year, year_month
from parcelcast.operators.cleaning import codes_to_double, fill_mean, fill_unknown
from parcelcast.operators.encoding import SharedVocabulary, vocabulary
from parcelcast.operators.joins import sales_left_properties, sales_with_properties
from parcelcast.operators.projection import (
    check_month,
    drop_by_name,
    drop_by_position,
    set_constant,
)
from parcelcast.functions import NUMBER
from parcelcast.schema import (
    CATEGORY_COLUMNS,
    DROPPED_POSITIONS,
    LOW_VALUE_COLUMNS,
    NUMERIC_FEATURES,
    PROPERTY_COLUMNS,
    PRUNED_BY_NAME,
)
from parcelcast.sources.reports import write_report
from parcelcast.sources.tables import properties, transactions
from parcelcast.workspace import new_folder

log = logging.getLogger(__name__)


# ---- pruning -------------------------------------------------------------------------

def run_drop_property_columns_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties without the 31 low-value columns, the other 27 in table order."""
    return drop_by_name(properties(spark, tables_dir), LOW_VALUE_COLUMNS)


def run_drop_property_columns_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties without 31 columns chosen by position (keeps tax_total, drops area_total_calc)."""
    return drop_by_position(properties(spark, tables_dir), DROPPED_POSITIONS)


def scoring_rows(props: DataFrame, month: int = 1) -> DataFrame:
    """Pruned properties with the scoring month as a leading ``transac`` column."""
    check_month(month)
    pruned = drop_by_name(props, LOW_VALUE_COLUMNS)
    return set_constant(pruned, "transac", month, first=True)


def run_set_scoring_month(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Every pruned property row, prepared to be scored for one month."""
    return scoring_rows(properties(spark, tables_dir), month)


# ---- filling and encoding ------------------------------------------------------------

def run_fill_unknown_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id_parcel and the 11 category columns, nulls replaced by 'unknown'."""
    props = properties(spark, tables_dir).select("id_parcel", *CATEGORY_COLUMNS)
    return fill_unknown(props, CATEGORY_COLUMNS)


def run_fill_numeric_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id_parcel and the 15 numeric features, null and NaN replaced by the column mean."""
    props = properties(spark, tables_dir).select("id_parcel", *NUMERIC_FEATURES)
    return fill_mean(props, NUMERIC_FEATURES)


def run_cast_codes_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """build_year, no_fip and quality read as numbers; text that is not a number is null."""
    cols = ["build_year", "no_fip", "quality"]
    props = properties(spark, tables_dir).select("id_parcel", *cols)
    return codes_to_double(props, cols)


def run_shared_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dictionary (value, code) over the 11 category columns of all properties."""
    return vocabulary(properties(spark, tables_dir), CATEGORY_COLUMNS)


def run_encode_categories_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id_parcel and the shared-dictionary code of each category column."""
    props = properties(spark, tables_dir).select("id_parcel", *CATEGORY_COLUMNS)
    codes = [f"{c}__code" for c in CATEGORY_COLUMNS]
    model = SharedVocabulary(inputCols=CATEGORY_COLUMNS, outputCols=codes).fit(props)
    encoded = model.transform(props)
    return encoded.select("id_parcel", *[F.col(f"{c}__code").cast("int").alias(c)
                                         for c in CATEGORY_COLUMNS])


# ---- sale dates ----------------------------------------------------------------------

def run_sale_period_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's year-month and month-of-year text, as written."""
    sales = transactions(spark, tables_dir)
    return sales.select("parcel_id", "transaction_date",
                        year_month("transaction_date").alias("year_month"),
                        month_of_year("transaction_date").alias("month_of_year"))


def sale_months(sales: DataFrame) -> DataFrame:
    """parcel_id, logerror and the two-character month of each sale."""
    return sales.select("parcel_id", "logerror",
                        month_of_year("transaction_date").alias("transac"))


def write_sale_months(sales: DataFrame, path: str) -> None:
    """Write the month-reduced sales as a new dataset, replacing an earlier one."""
    sale_months(sales).write.mode("overwrite").parquet(path)


def run_reduce_sale_dates_to_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale reduced to parcel, label and month text, written as a new dataset."""
    path = new_folder(spark, "sale_months")
    write_sale_months(transactions(spark, tables_dir), path)
    return spark.read.parquet(path)


# ---- repeated sale records -----------------------------------------------------------

def latest_sale_records(sales: DataFrame) -> DataFrame:
    """One row per (parcel, sale date): the last loaded record, with the number of records.

    Re-sent copies and corrections of a sale arrive later, so the latest load wins
    (ties broken by the larger label). A grouped ``max_by`` is aggregated partially
    in every task, so a sale sent many times never gathers in one task.
    """
    latest = sales.groupBy("parcel_id", "transaction_date").agg(
        F.max_by(F.struct("logerror", "loaded_at"), F.struct("loaded_at", "logerror"))
        .alias("_last"),
        F.count(F.lit(1)).alias("records"))
    return latest.select("parcel_id", "_last.logerror", "transaction_date", "_last.loaded_at",
                         "records")


def run_latest_sale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last loaded record of every sale, dropping copies and superseded re-sends."""
    return latest_sale_records(transactions(spark, tables_dir))


# ---- joins ---------------------------------------------------------------------------

def run_join_sales_to_properties_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its parcel's 26 pruned attributes (nulls for unknown parcels)."""
    sales = transactions(spark, tables_dir).select("parcel_id", "logerror", "transaction_date")
    joined = sales_left_properties(sales, properties(spark, tables_dir))
    return joined.select("parcel_id", "logerror", "transac",
                         *[c for c in PRUNED_BY_NAME if c != "id_parcel"])


def training_table(props: DataFrame, sales: DataFrame) -> DataFrame:
    """The 58 property columns of each sold parcel, then transac and logerror."""
    return sales_with_properties(props, sales)


def training_table_report(props: DataFrame, sales: DataFrame) -> dict:
    """Sales whose parcel is unknown, and parcels with several property rows."""
    ids = props.select("id_parcel").distinct()
    orphan_sales = sales.join(ids, sales["parcel_id"] == ids["id_parcel"], "left_anti").count()
    repeated = (props.groupBy("id_parcel").count().where(F.col("count") > 1).count())
    return {"sales_without_parcel": orphan_sales, "parcels_with_several_rows": repeated}


def write_training_table(props: DataFrame, sales: DataFrame, path: str) -> dict:
    """Write the training table (replacing earlier output) and return the report."""
    training_table(props, sales).write.mode("overwrite").parquet(path)
    report = training_table_report(props, sales)
    log.info("training table written to %s: %s", path, report)
    return report


def run_build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training table and its report; return the written table."""
    path = new_folder(spark, "training_table")
    report = write_training_table(properties(spark, tables_dir), transactions(spark, tables_dir),
                                  path)
    write_report(spark, report, f"{path}_report")
    return spark.read.parquet(path)


def joined_means(props: DataFrame, sales: DataFrame, cols) -> dict:
    """Mean of each property column over the (property row, sale) pairs of the join.

    A property row occurs in the join once per sale of its parcel, so the mean is a
    sale-count-weighted mean over property rows: the sales are first reduced to one
    count per parcel and only the needed property columns are joined to them,
    instead of materialising the full join. Null and NaN values are left out.
    """
    counts = sales.groupBy(F.col("parcel_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    rows = props.select("id_parcel", *cols).join(counts, F.col("id_parcel") == F.col("_pid"))
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(c), F.col(c).cast("double"))
        aggs.append((F.sum(v * F.col("_n")) / F.sum(F.when(v.isNotNull(), F.col("_n"))))
                    .alias(c))
    return rows.agg(*aggs).first().asDict()


def clean_training_rows(props: DataFrame, sales: DataFrame) -> DataFrame:
    """Matched sales with category gaps set to 'unknown' and numeric gaps to the mean.

    Means are over the joined rows, so a parcel sold twice counts twice.
    """
    means = joined_means(props, sales, NUMERIC_FEATURES)
    sale_cols = sales.select(
        F.col("parcel_id").alias("_sale_parcel"), "transaction_date",
        year_month("transaction_date").alias("transac"), "logerror")
    joined = props.select("id_parcel", *CATEGORY_COLUMNS, *NUMERIC_FEATURES).join(
        sale_cols, F.col("id_parcel") == F.col("_sale_parcel"))
    filled = fill_unknown(joined, CATEGORY_COLUMNS).withColumns({
        c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(means[c]).cast("double"))
            .otherwise(F.col(c)) for c in NUMERIC_FEATURES})
    return filled.select(F.col("_sale_parcel").alias("parcel_id"), "transaction_date", "transac",
                         *CATEGORY_COLUMNS, *NUMERIC_FEATURES, "logerror")


def run_clean_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training row of every matched sale: 'unknown' for missing categories, means for numbers."""
    return clean_training_rows(properties(spark, tables_dir), transactions(spark, tables_dir))


# ---- reference SQL (DuckDB, over views named after the tables) -----------------------

def _unknown(c: str, alias: str = "") -> str:
    return f"coalesce({alias}{c}, 'unknown')"


def _nan_safe_mean(c: str, alias: str = "") -> str:
    return f"avg({alias}{c}) FILTER (WHERE NOT isnan({alias}{c}))"


def _filled(c: str, alias: str, source: str) -> str:
    """A numeric cell, or the mean of its column over ``source`` when null or NaN."""
    return (f"CASE WHEN {alias}{c} IS NULL OR isnan({alias}{c}) "
            f"THEN (SELECT {_nan_safe_mean(c)} FROM {source}) ELSE {alias}{c} END AS {c}")


DROP_PROPERTY_COLUMNS_BY_NAME_SQL = f"SELECT {', '.join(PRUNED_BY_NAME)} FROM properties"

DROP_PROPERTY_COLUMNS_BY_POSITION_SQL = (
    "SELECT " + ", ".join(c for i, c in enumerate(PROPERTY_COLUMNS) if i not in DROPPED_POSITIONS)
    + " FROM properties")

SET_SCORING_MONTH_SQL = f"SELECT CAST(1 AS INTEGER) AS transac, {', '.join(PRUNED_BY_NAME)} FROM properties"

FILL_UNKNOWN_CATEGORIES_SQL = (
    "SELECT id_parcel, "
    + ", ".join(f"{_unknown(c)} AS {c}" for c in CATEGORY_COLUMNS) + " FROM properties")

FILL_NUMERIC_MEANS_SQL = f"""
SELECT p.id_parcel, {', '.join(_filled(c, 'p.', 'properties') for c in NUMERIC_FEATURES)}
FROM properties p
"""

_STRIPPED = "regexp_replace({c}, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')"


def _as_number(c: str) -> str:
    t = _STRIPPED.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN CAST({t} AS DOUBLE) END"


CAST_CODES_TO_DOUBLE_SQL = (
    "SELECT id_parcel, "
    + ", ".join(f"{_as_number(c)} AS {c}" for c in ["build_year", "no_fip", "quality"])
    + " FROM properties")

_ALL_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT {_unknown(c)} AS value FROM properties" for c in CATEGORY_COLUMNS)

SHARED_VOCABULARY_SQL = f"""
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT value FROM ({_ALL_CATEGORY_VALUES}))
"""

ENCODE_CATEGORIES_SHARED_SQL = (
    f"WITH vocab AS ({SHARED_VOCABULARY_SQL}) SELECT p.id_parcel, "
    + ", ".join(f"v{i}.code AS {c}" for i, c in enumerate(CATEGORY_COLUMNS))
    + " FROM properties p "
    + " ".join(f"LEFT JOIN vocab v{i} ON v{i}.value = {_unknown(c, 'p.')}"
               for i, c in enumerate(CATEGORY_COLUMNS)))

SALE_PERIOD_COLUMNS_SQL = """
SELECT parcel_id, transaction_date, substr(transaction_date, 1, 7) AS year_month,
       substr(transaction_date, 6, 2) AS month_of_year
FROM transactions
"""

REDUCE_SALE_DATES_TO_MONTH_SQL = """
SELECT parcel_id, logerror, substr(transaction_date, 6, 2) AS transac FROM transactions
"""

JOIN_SALES_TO_PROPERTIES_LEFT_SQL = (
    "SELECT t.parcel_id, t.logerror, substr(t.transaction_date, 6, 2) AS transac, "
    + ", ".join(f"p.{c}" for c in PRUNED_BY_NAME if c != "id_parcel")
    + " FROM transactions t LEFT JOIN properties p ON p.id_parcel = t.parcel_id")

BUILD_TRAINING_TABLE_SQL = (
    "SELECT " + ", ".join(f"p.{c}" for c in PROPERTY_COLUMNS)
    + ", substr(t.transaction_date, 1, 7) AS transac, t.logerror"
    + " FROM properties p JOIN transactions t ON p.id_parcel = t.parcel_id")

CLEAN_TRAINING_ROWS_SQL = f"""
WITH j AS (
  SELECT t.parcel_id, t.transaction_date, substr(t.transaction_date, 1, 7) AS transac,
         {', '.join(f'p.{c}' for c in CATEGORY_COLUMNS + NUMERIC_FEATURES)}, t.logerror
  FROM transactions t JOIN properties p ON p.id_parcel = t.parcel_id)
SELECT j.parcel_id, j.transaction_date, j.transac,
       {', '.join(f'{_unknown(c, "j.")} AS {c}' for c in CATEGORY_COLUMNS)},
       {', '.join(_filled(c, 'j.', 'j') for c in NUMERIC_FEATURES)},
       j.logerror
FROM j
"""

LATEST_SALE_RECORDS_SQL = """
SELECT parcel_id, logerror, transaction_date, loaded_at AT TIME ZONE 'UTC' AS loaded_at, records
FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, transaction_date
                               ORDER BY loaded_at DESC, logerror DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY parcel_id, transaction_date) AS records
  FROM transactions)
WHERE rn = 1
"""
