"""Inspection jobs: counts, value lists, means, profiles and screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators import profile
from parcelcast.operators.projection import smallest_rows
from parcelcast.plans.preparation import training_table
from parcelcast.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES, PROPERTY_TYPES
from parcelcast.sources.tables import properties, transactions

QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def run_count_input_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct parcels of the property and sale tables."""
    return profile.row_and_key_counts([
        ("properties", properties(spark, tables_dir), "id_parcel"),
        ("transactions", transactions(spark, tables_dir), "parcel_id"),
    ])


def run_distinct_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column_name, value, row_count) for each category column's non-null values."""
    return profile.value_counts(properties(spark, tables_dir), CATEGORY_COLUMNS)


def run_numeric_column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean of the non-null, non-NaN values of each numeric feature."""
    return profile.column_means(properties(spark, tables_dir), NUMERIC_FEATURES)


def run_property_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaN, distinct values and range of every property column."""
    return profile.column_profile(properties(spark, tables_dir))


def run_approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per category column (HyperLogLog++, 2% error)."""
    return profile.approx_cardinality(properties(spark, tables_dir), CATEGORY_COLUMNS)


def run_approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the numeric features and of the label."""
    props = profile.approx_quantiles(properties(spark, tables_dir), NUMERIC_FEATURES,
                                     QUANTILE_PROBABILITIES)
    label = profile.approx_quantiles(transactions(spark, tables_dir), ["logerror"],
                                     QUANTILE_PROBABILITIES)
    return props.unionByName(label)


def run_correlation_screen(spark: SparkSession, tables_dir: str,
                           min_abs: float = 0.01) -> DataFrame:
    """Correlation of each double property column with the label over matched sales."""
    table = training_table(properties(spark, tables_dir), transactions(spark, tables_dir))
    doubles = [c for c, t in PROPERTY_TYPES.items() if t == "double"]
    return profile.correlation_screen(table, doubles, "logerror", min_abs)


def run_preview_properties(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n property rows with the smallest parcel numbers, sorted (never a full sort)."""
    return smallest_rows(properties(spark, tables_dir), "id_parcel", n)


# ---- reference SQL (DuckDB, over views named after the tables) -----------------------

def _ok(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


COUNT_INPUT_ROWS_SQL = """
SELECT 'properties' AS table_name, count(*) AS row_count, count(DISTINCT id_parcel) AS distinct_parcels
FROM properties
UNION ALL
SELECT 'transactions', count(*), count(DISTINCT parcel_id) FROM transactions
"""

DISTINCT_CATEGORY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM properties "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORY_COLUMNS)

NUMERIC_COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_ok(c)}) AS value_count, "
    f"avg({c}) FILTER (WHERE {_ok(c)}) AS mean FROM properties" for c in NUMERIC_FEATURES)


def _profile_select(c: str, t: str) -> str:
    if t == "double":
        return (f"SELECT '{c}' AS column_name, 'double' AS data_type, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, count(*) FILTER (WHERE isnan({c})) AS nans, "
                f"count(DISTINCT {c}) FILTER (WHERE {_ok(c)}) AS \"distinct\", "
                f"min({c}) FILTER (WHERE {_ok(c)}) AS min_value, "
                f"max({c}) FILTER (WHERE {_ok(c)}) AS max_value, "
                f"avg({c}) FILTER (WHERE {_ok(c)}) AS mean FROM properties")
    if t == "bigint":
        return (f"SELECT '{c}' AS column_name, 'bigint' AS data_type, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, CAST(0 AS BIGINT) AS nans, "
                f"count(DISTINCT {c}) AS \"distinct\", CAST(min({c}) AS DOUBLE) AS min_value, "
                f"CAST(max({c}) AS DOUBLE) AS max_value, avg({c}) AS mean FROM properties")
    return (f"SELECT '{c}' AS column_name, 'string' AS data_type, count(*) AS rows, "
            f"count(*) - count({c}) AS nulls, CAST(0 AS BIGINT) AS nans, "
            f"count(DISTINCT {c}) AS \"distinct\", CAST(NULL AS DOUBLE) AS min_value, "
            f"CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean FROM properties")


PROPERTY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_select(c, t) for c, t in PROPERTY_TYPES.items())


def _correlation_select(c: str) -> str:
    both = f"{_ok(c)} AND {_ok('logerror')}"
    r = f"corr(logerror, {c}) FILTER (WHERE {both})"
    r = f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 OR isnan({r}) THEN NULL ELSE {r} END"
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {both}) AS n, {r} AS r "
            f"FROM training")


CORRELATION_SCREEN_SQL = f"""
WITH training AS (
  SELECT p.*, t.logerror FROM properties p JOIN transactions t ON p.id_parcel = t.parcel_id),
screen AS ({' UNION ALL '.join(_correlation_select(c) for c, t in PROPERTY_TYPES.items()
                                 if t == 'double')})
SELECT column_name, n, r, r IS NULL OR abs(r) < 0.01 AS weak FROM screen
"""

PREVIEW_PROPERTIES_SQL = "SELECT * FROM properties ORDER BY id_parcel LIMIT 20"
