"""Numbered lines of text files that Spark reads in splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.workspace import new_folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of the text files at ``path``, a folder, a file or a pattern.

    Large files are read by many tasks. Each split's lines are counted, and the counts of the splits
    before it in the file give the number of its first line. The lines are stored first, since another
    reading could cut the files in other places.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    stored = new_folder(spark, "lines")
    raw.write.parquet(stored)
    lines = spark.read.parquet(stored)
    splits = lines.groupBy("file_name", "split").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("split")) - F.col("n")
    splits = splits.select("file_name", "split", (before - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["file_name", "split"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
