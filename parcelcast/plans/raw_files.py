"""Jobs over raw export lines and files: ingesting, scanning, pruning and writing."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.schema import (
    KEPT_POSITIONS,
    KEPT_POSITIONS_59,
    PROPERTY_COLUMNS,
    PROPERTY_SCHEMA,
    PRUNED_BY_POSITION,
    SPARSE_SLOTS,
)
from parcelcast.sources import csv_lines
from parcelcast.sources.csv_files import read_csv, write_csv
from parcelcast.sources.libsvm import read_sparse, rejected_sparse_lines, valid_sparse_rows, write_sparse
from parcelcast.sources.reports import write_report
from parcelcast.sources.tables import properties, read_table
from parcelcast.workspace import new_folder

log = logging.getLogger(__name__)


# ---- property export lines -----------------------------------------------------------

def ingest_property_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> dict:
    """Write accepted lines as the typed property table and rejected ones to quarantine.

    Both outputs are replaced if they exist. Returns the counts of accepted,
    rejected and skipped (empty or header) lines.
    """
    classified = csv_lines.classify_property_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    (classified.where(F.col("status") == "accepted")
     .select("file_name", "line_no", *PROPERTY_COLUMNS)
     .write.mode("overwrite").parquet(table_path))
    (classified.where(F.col("status") == "rejected")
     .select("file_name", "line_no", F.col("line").alias("text"), "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    counts = {r["status"]: r["n"] for r in
              classified.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    classified.unpersist()
    report = {k: counts.get(k, 0) for k in ("accepted", "rejected", "skipped")}
    log.info("property lines ingested: %s", report)
    return report


def run_ingest_property_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed property rows from the raw export lines that are well-formed rows."""
    root = new_folder(spark, "property_ingest")
    report = ingest_property_lines(read_table(spark, tables_dir, "property_csv"),
                                   f"{root}/properties", f"{root}/quarantine")
    write_report(spark, report, f"{root}/report")
    return spark.read.parquet(f"{root}/properties")


def run_scan_property_csv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line's first 58 fields as text, bound by position."""
    return csv_lines.scan_property_lines(read_table(spark, tables_dir, "property_csv"), typed=False)


def run_scan_property_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line's first 58 fields with the declared types; bad numbers null."""
    return csv_lines.scan_property_lines(read_table(spark, tables_dir, "property_csv"), typed=True)


# ---- sale export lines ---------------------------------------------------------------

def ingest_sale_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> dict:
    """Write valid sale lines as typed sales and invalid ones to quarantine (replacing both)."""
    classified = csv_lines.classify_sale_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    (classified.where(F.col("status") == "accepted")
     .select("file_name", "line_no", *csv_lines.SALE_FIELDS)
     .write.mode("overwrite").parquet(table_path))
    (classified.where(F.col("status") == "rejected")
     .select("file_name", "line_no", F.col("line").alias("text"), "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    counts = {r["status"]: r["n"] for r in
              classified.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    classified.unpersist()
    report = {k: counts.get(k, 0) for k in ("accepted", "rejected", "skipped")}
    log.info("sale lines ingested: %s", report)
    return report


def run_ingest_transaction_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales from the raw sale lines that pass validation."""
    root = new_folder(spark, "sale_ingest")
    report = ingest_sale_lines(read_table(spark, tables_dir, "transaction_csv"),
                               f"{root}/sales", f"{root}/quarantine")
    write_report(spark, report, f"{root}/report")
    return spark.read.parquet(f"{root}/sales")


# ---- position-based pruning of raw lines ---------------------------------------------

def pruned_property_lines(lines: DataFrame) -> DataFrame:
    """27 fields of each raw property line, chosen by position and the line's width."""
    return csv_lines.prune_lines_by_position(lines, KEPT_POSITIONS_59, KEPT_POSITIONS,
                                             PRUNED_BY_POSITION)


def write_pruned_lines(pruned: DataFrame, path: str) -> None:
    """Write one comma-separated text line per pruned line, replacing earlier output."""
    text = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in PRUNED_BY_POSITION])
    pruned.select(text.alias("value")).write.mode("overwrite").text(path)


def run_prune_property_lines_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """27 fields of every raw property line by position, also written as comma-separated text."""
    pruned = pruned_property_lines(read_table(spark, tables_dir, "property_csv"))
    write_pruned_lines(pruned, new_folder(spark, "pruned_lines"))
    return pruned


# ---- CSV export ----------------------------------------------------------------------

def run_export_properties_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the property table as CSV with headers to a new folder and read it back."""
    path = new_folder(spark, "properties_csv")
    write_csv(properties(spark, tables_dir).select(*PROPERTY_COLUMNS), path)
    return read_csv(spark, path, PROPERTY_SCHEMA)


# ---- sparse-format lines -------------------------------------------------------------

def scan_sparse_lines(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Valid sparse-format rows; rejected lines are written with their reason to ``rejects_path``."""
    rejected_sparse_lines(lines, SPARSE_SLOTS).write.mode("overwrite").parquet(rejects_path)
    return valid_sparse_rows(lines, SPARSE_SLOTS)


def run_scan_libsvm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sparse-format lines as (file_name, line_no, label, slots, values)."""
    lines = read_table(spark, tables_dir, "libsvm_lines")
    return scan_sparse_lines(lines, new_folder(spark, "sparse_rejects"))


def run_select_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label, slots and values of the valid sparse lines, in that order."""
    rows = valid_sparse_rows(read_table(spark, tables_dir, "libsvm_lines"), SPARSE_SLOTS)
    return rows.select("label", "slots", "values")


def run_write_libsvm_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid sparse rows as sparse-format text and read the files back."""
    rows = valid_sparse_rows(read_table(spark, tables_dir, "libsvm_lines"), SPARSE_SLOTS)
    path = new_folder(spark, "sparse_rows")
    write_sparse(rows, path)
    return read_sparse(spark, path, SPARSE_SLOTS)


# ---- reference SQL (DuckDB, over views named after the tables) -----------------------

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

INGEST_TRANSACTION_CSV_SQL = f"""
WITH l AS (
  SELECT file_name, line_no,
    regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                   '\\r$', '') AS t
  FROM transaction_csv),
d AS (
  SELECT file_name, line_no, string_split(t, ',') AS parts FROM l
  WHERE t <> '' AND split_part(t, ',', 1) <> 'parcelid'),
f AS (
  SELECT file_name, line_no, len(parts) AS n,
    regexp_replace(parts[1], '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') AS a,
    regexp_replace(parts[2], '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') AS b,
    regexp_replace(parts[3], '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') AS c
  FROM d)
SELECT file_name, line_no, CAST(a AS BIGINT) AS parcel_id, CAST(b AS DOUBLE) AS logerror,
       CAST(c AS DATE) AS transaction_date
FROM f
WHERE n = 3 AND regexp_full_match(a, '[0-9]+') AND regexp_full_match(b, '{_NUMBER}')
  AND regexp_full_match(c, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(c, '%Y-%m-%d') IS NOT NULL
"""


def _pick(a: int, b: int) -> str:
    return f"CASE WHEN len(p) = 59 THEN p[{a + 1}] ELSE p[{b + 1}] END"


PRUNE_PROPERTY_LINES_BY_POSITION_SQL = f"""
WITH l AS (
  SELECT file_name, line_no,
    regexp_replace(line, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') AS t
  FROM property_csv),
d AS (
  SELECT file_name, line_no, string_split(t, ',') AS p FROM l
  WHERE t <> '' AND split_part(CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END,
                               ',', 1) <> 'parcelid')
SELECT file_name, line_no,
  {', '.join(f'{_pick(a, b)} AS {n}' for a, b, n in zip(KEPT_POSITIONS_59, KEPT_POSITIONS, PRUNED_BY_POSITION))}
FROM d
"""

EXPORT_PROPERTIES_CSV_SQL = f"SELECT {', '.join(PROPERTY_COLUMNS)} FROM properties"
