"""Intermediate tables that outlive the executors which made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parcelcast.workspace import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Later steps start from the files: losing an executor costs no recomputation, and the
    planner knows the table's size.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Marked for broadcast if it has at most ``max_rows`` rows, else left to the planner.

    Meant for stored tables of one or two numbers a row, whose rows are cheap to count.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
