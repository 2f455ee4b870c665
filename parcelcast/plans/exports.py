"""Jobs that start from CSV exports: scoring every exported home, and refreshing the property table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators.projection import check_month
from parcelcast.plans.final_model import labelled_sales, score_properties, train_final_forest
from parcelcast.plans.raw_files import ingest_property_lines, ingest_sale_lines
from parcelcast.schema import PROPERTY_COLUMNS
from parcelcast.sources.reports import write_report
from parcelcast.sources.tables import properties, read_table
from parcelcast.sources.text_lines import read_lines
from parcelcast.sources.versions import new_version, output_address


def score_exports(property_lines: DataFrame, sale_lines: DataFrame, folder: str, month: int = 1) -> DataFrame:
    """(id_parcel, month, prediction) for every distinct home of an export, by a forest trained on its sales.

    Both inputs are raw lines (file_name, line_no, line). Written below ``folder``, replacing what is
    there: the typed tables ``properties.parquet`` and ``transactions.parquet``, which other jobs can
    read, the rejected lines of both with a reason, a report, the ``model`` and the ``scores``.
    """
    check_month(month)
    spark = property_lines.sparkSession
    homes = ingest_property_lines(property_lines, f"{folder}/properties.parquet", f"{folder}/rejected_properties")
    sales = ingest_sale_lines(sale_lines, f"{folder}/transactions.parquet", f"{folder}/rejected_transactions")
    write_report(spark, {f"properties_{k}": n for k, n in homes.items()} | {f"transactions_{k}": n for k, n in sales.items()},
                 f"{folder}/report")
    props = spark.read.parquet(f"{folder}/properties.parquet").select(*PROPERTY_COLUMNS)
    known = spark.read.parquet(f"{folder}/transactions.parquet").withColumn("transaction_date", F.col("transaction_date").cast("string"))
    model = train_final_forest(labelled_sales(props, known, split=True), f"{folder}/model", replace=True)["model"]
    score_properties(model, props, [month]).write.mode("overwrite").parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def score_export_files(spark: SparkSession, property_path: str, sale_path: str, folder: str, month: int = 1) -> DataFrame:
    """`score_exports` of CSV files: ``property_path`` and ``sale_path`` are folders, files or patterns."""
    return score_exports(read_lines(spark, property_path), read_lines(spark, sale_path), folder, month)


def run_score_from_csv_exports(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Predicted log error of every exported home for one month, starting from raw export lines."""
    check_month(month)
    with new_version(spark, output_address(spark, "export_scores", tables_dir)) as folder:
        return score_exports(read_table(spark, tables_dir, "property_csv"), read_table(spark, tables_dir, "transaction_csv"), folder, month)


# ---- refreshing the property table -----------------------------------------------------

def _tax_year() -> Column:
    """Orders tax years: null lowest, then NaN, then numbers."""
    year = F.col("tax_year")
    known = ~F.isnan(year) & year.isNotNull()
    return F.struct(F.when(year.isNull(), 0).when(known, 2).otherwise(1).alias("kind"), F.when(known, year).otherwise(0.0).alias("year"))


def refreshed_properties(props: DataFrame, export: DataFrame) -> DataFrame:
    """One row per parcel of either table: its last exported line, else its property row of the latest tax year.

    ``export`` has the property columns, file_name and line_no. Each row comes whole from one input row,
    ``source`` tells from which table. Rivals equal in tax year go by a hash of their content, so every
    run chooses the same one. Rivals meet in partial aggregations, so a parcel with many rows costs one row a task.
    """
    content = F.xxhash64(*PROPERTY_COLUMNS).alias("content")
    old = props.select(*PROPERTY_COLUMNS, F.lit("table").alias("source"), F.struct(
        F.lit(0).alias("newer"), _tax_year().alias("tax"), F.lit("").alias("file"), F.lit(0).cast("bigint").alias("line"), content).alias("rank"))
    none = F.struct(F.lit(0).alias("kind"), F.lit(0.0).alias("year"))
    new = export.select(*PROPERTY_COLUMNS, F.lit("export").alias("source"), F.struct(
        F.lit(1).alias("newer"), none.alias("tax"), F.col("file_name").alias("file"), F.col("line_no").alias("line"), content).alias("rank"))
    rest = [c for c in PROPERTY_COLUMNS if c != "id_parcel"]
    best = old.union(new).groupBy("id_parcel").agg(F.max_by(F.struct(*rest, "source"), "rank").alias("best"))
    return best.select("id_parcel", "best.*")


def run_refresh_property_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The property table brought up to date with the export, one current row per parcel."""
    with new_version(spark, output_address(spark, "current_properties", tables_dir)) as folder:
        report = ingest_property_lines(read_table(spark, tables_dir, "property_csv"), f"{folder}/export", f"{folder}/rejected")
        write_report(spark, report, f"{folder}/report")
        refreshed = refreshed_properties(properties(spark, tables_dir), spark.read.parquet(f"{folder}/export"))
        refreshed.write.mode("overwrite").parquet(f"{folder}/properties.parquet")
        return spark.read.parquet(f"{folder}/properties.parquet")
