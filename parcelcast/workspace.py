"""Where jobs write their outputs, checkpoints and models.

Jobs write below one shared root so that every executor and a restarted driver
see the same files. The root is the cluster's ``spark.checkpoint.dir``; only a
local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which is
    then also registered as its checkpoint folder. A cluster session without it
    is refused: a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelcast-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A path that is the same in every session with the same ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows read from a new folder, so that using them again does not compute them again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
