"""Continuous ingestion of sale export lines, with the same validation as the batch job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.sources.csv_lines import SALE_FIELDS, classify_sale_lines

BATCH_COLUMN = "batch_id"


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for one micro-batch of one query; restarts from its checkpoint keep it.

    Queries with other checkpoints have other names, so they can write to one table.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{batch_id}"


def start_sale_line_ingest(lines: DataFrame, sales_path: str, quarantine_path: str,
                           checkpoint_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Append accepted lines to the sales table and rejected ones to quarantine.

    One query classifies each micro-batch once and writes both outputs under the
    batch's id (``batch_id=<query>-<n>`` folders), so a batch replayed after a restart
    overwrites its own rows: nothing is lost or written twice. ``once`` processes
    what has landed and stops; otherwise the query keeps running.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        classified = classify_sale_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (classified.where(F.col("status") == "accepted")
             .select("file_name", "line_no", *SALE_FIELDS)
             .write.mode("overwrite").parquet(f"{sales_path}/{BATCH_COLUMN}={name}"))
            (classified.where(F.col("status") == "rejected")
             .select("file_name", "line_no", F.col("line").alias("text"), "reason")
             .write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_COLUMN}={name}"))
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    return [writer.start()]


def read_ingested(spark, path: str) -> DataFrame:
    """The rows written by the ingest stream, without its batch column."""
    df = spark.read.parquet(path)
    return df.drop(BATCH_COLUMN)
