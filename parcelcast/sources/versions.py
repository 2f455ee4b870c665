"""Outputs at a place that stays the same, replaced as a whole.

A job writes each new version of its output beside the one in use and switches when all is written,
so readers never find a table missing or half-written. The next run takes the place of the older one,
which leaves two versions at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parcelcast.workspace import lasting_folder


def output_address(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where ``job`` keeps its output for the tables in ``tables_dir``, in every session."""
    inputs = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return lasting_folder(spark, f"{job}-{inputs}")


def _latest(spark: SparkSession, address: str) -> int:
    try:
        return spark.read.schema("version bigint").parquet(f"{address}/versions").agg(F.max("version")).first()[0] or 0
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def current_version(spark: SparkSession, address: str) -> str | None:
    """The folder of the version in use; None before the first."""
    version = _latest(spark, address)
    return f"{address}/{version % 2}" if version else None


@contextmanager
def new_version(spark: SparkSession, address: str) -> Iterator[str]:
    """A folder to write the next version to, replacing what is there; it is used from the end of the block on.

    One job at a time may write to an address. If the block fails, the version in use stays.
    """
    version = _latest(spark, address) + 1
    yield f"{address}/{version % 2}"
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{address}/versions")
