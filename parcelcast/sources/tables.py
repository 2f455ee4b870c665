"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "properties")


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")


def tables_version(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A text that changes whenever a file of the named tables is added, removed or rewritten."""
    parts = []
    for name in names:
        files = read_table(spark, tables_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        found = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        parts.append(f"{found[0]:x}-{(found[1] or 0) % 2**64:016x}")
    return "-".join(parts)
