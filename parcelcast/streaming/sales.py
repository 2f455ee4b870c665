"""Streaming jobs over sale records as they land.

Properties are a fixed table joined to each micro-batch (a stream-static join):
no state is kept for it, and a record arriving months after its sale is joined
like any other, so late records are never dropped.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.operators.joins import sales_with_properties
from parcelcast.operators.partitioning import ROWS_PER_PARTITION
from parcelcast.plans.final_model import labelled_sales
from parcelcast.streaming.ingest import batch_name

log = logging.getLogger(__name__)


def keyed_properties(props: DataFrame, key: str = "id_parcel") -> DataFrame:
    """The property table partitioned and sorted by parcel and cached, for stream-static joins.

    Laid out as the join needs it, the cached table is reused by every micro-batch as
    it is, so a batch shuffles and sorts only its newly landed sales instead of the
    whole property table. Larger tables get more partitions, so that sorting one fits
    into memory. Unpersist the table when the streams stop.

    A fixed layout cannot split a hot key later, so the table is only laid out
    when no parcel holds more rows than one partition's fair share; otherwise it
    is returned as it is and adaptive execution splits the hot key in each batch.
    """
    sizes = props.groupBy(key).count().agg(F.max("count").alias("top"),
                                           F.sum("count").alias("rows")).first()
    partitions = max(int(props.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     -(-(sizes["rows"] or 0) // ROWS_PER_PARTITION))
    if sizes["rows"] and sizes["top"] > max(1, sizes["rows"] // partitions):
        log.info("property table not pre-partitioned: one parcel holds %d of %d rows",
                 sizes["top"], sizes["rows"])
        return props
    return props.repartition(partitions, key).sortWithinPartitions(key).persist()


def _start(df: DataFrame, path: str, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(path)


def start_training_rows(records: DataFrame, props: DataFrame, table_path: str,
                        checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append each arriving sale's training rows (58 property columns, transac, logerror)."""
    return _start(sales_with_properties(props, records), table_path, checkpoint_dir, once)


def scored_records(records: DataFrame, props: DataFrame, model: PipelineModel) -> DataFrame:
    """Usable arriving sales, left-joined to their property rows and scored."""
    rows = labelled_sales(props, records)
    return model.transform(rows).select("parcel_id", "transaction_date", "loaded_at",
                                        "logerror", "prediction")


def start_scoring(records: DataFrame, props: DataFrame, model: PipelineModel,
                  table_path: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append every arriving usable sale with the saved model's prediction."""
    return _start(scored_records(records, props, model), table_path, checkpoint_dir, once)


def load_month(ts: F.Column, session_time_zone: str) -> F.Column:
    """Calendar month (UTC) of a timestamp as 'YYYY-MM', whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_time_zone), "yyyy-MM")


def start_error_monitor(records: DataFrame, props: DataFrame, model: PipelineModel,
                        table_path: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Keep per-month-of-loading error figures of the model up to date.

    Each micro-batch is scored and reduced to per-month sums (count, squared
    error, error) as an ordinary batch job, written under its batch id (a batch
    replayed after a restart overwrites its own sums), and the small summary table
    is rewritten from all sums. No streaming state is kept, so the month key space
    costs nothing per batch, and the figures equal those over all scored rows.
    """
    tz = records.sparkSession.conf.get("spark.sql.session.timeZone")
    parts_path = f"{table_path}_batches"

    def publish(batch: DataFrame, batch_id: int) -> None:
        scored = scored_records(batch, props, model)
        err = F.col("logerror") - F.col("prediction")
        sums = scored.groupBy(load_month(F.col("loaded_at"), tz).alias("load_month")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sq"), F.sum(err).alias("e"))
        sums.write.mode("overwrite").parquet(f"{parts_path}/batch_id={batch_name(batch, batch_id)}")
        spark = batch.sparkSession
        total = spark.read.parquet(parts_path).groupBy("load_month").agg(
            F.sum("n").alias("n"), F.sum("sq").alias("sq"), F.sum("e").alias("e"))
        out = total.select("load_month", "n", (F.col("sq") / F.col("n")).alias("mse"),
                           (F.col("e") / F.col("n")).alias("mean_error"))
        out.coalesce(1).write.mode("overwrite").parquet(table_path)

    writer = records.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
