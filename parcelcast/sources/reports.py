"""Job reports: small tables of named counts written next to a job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report(spark: SparkSession, report: dict, path: str) -> DataFrame:
    """Write one row per (name, value) count, replacing an earlier report at ``path``."""
    rows = [(str(k), int(v)) for k, v in report.items()]
    df = spark.createDataFrame(rows, "name string, value bigint")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return df
