"""Saving and loading fitted pipelines."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def save_model(model: PipelineModel, path: str, replace: bool = False) -> str:
    """Persist a fitted pipeline (its preparation and its trees) to ``path``."""
    writer = model.write()
    if replace:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a pipeline saved by ``save_model``."""
    return PipelineModel.load(path)


def stage_path(spark: SparkSession, pipeline_path: str, index: int = -1) -> str:
    """Folder where a saved pipeline keeps one of its stages (the last by default)."""
    metadata = DefaultParamsReader.loadMetadata(pipeline_path, spark)
    uids = metadata["paramMap"]["stageUids"]
    i = index % len(uids)
    return PipelineSharedReadWrite.getStagePath(uids[i], i, len(uids), f"{pipeline_path}/stages")


def record_model(spark: SparkSession, report: dict, address: str) -> None:
    """Note a saved model's path and figures at ``address``, in place of earlier notes there."""
    note = spark.createDataFrame([(json.dumps(report),)], "report string").withColumn("noted_at", F.current_timestamp())
    note.coalesce(1).write.mode("append").parquet(address)


def recorded_model(spark: SparkSession, address: str) -> dict | None:
    """What ``record_model`` noted last at ``address``; None if there is nothing."""
    try:
        notes = spark.read.schema("report string, noted_at timestamp").parquet(address)
        row = notes.orderBy(F.desc_nulls_last("noted_at"), "report").first()
        return json.loads(row.report) if row else None
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
