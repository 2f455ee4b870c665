"""Streaming sources: landing folders of Parquet files, read oldest file first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.schema import SALES_SCHEMA, ddl_schema

LINES_SCHEMA = ddl_schema("file_name string, line_no bigint, line string")


def _reader(spark: SparkSession, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def sale_records(spark: SparkSession, landing_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Sale records (parcel_id, logerror, transaction_date, loaded_at) as they land.

    Files are taken oldest first; by default each micro-batch takes every file
    that has landed, ``files_per_batch`` caps that.
    """
    return _reader(spark, SALES_SCHEMA, files_per_batch).parquet(landing_dir)


def export_lines(spark: SparkSession, landing_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Raw export lines (file_name, line_no, line) as their files land."""
    return _reader(spark, LINES_SCHEMA, files_per_batch).parquet(landing_dir)
