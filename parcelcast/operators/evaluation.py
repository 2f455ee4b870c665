"""Prediction error over scored rows, as one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_metrics(scored: DataFrame, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """n, mean squared error and its root; rows missing either side are left out."""
    ok = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    return ok.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse")).select(
        "n", "mse", F.sqrt("mse").alias("rmse"))
