"""Filling gaps and reading numeric codes.

Means are learned by ``pyspark.ml.feature.Imputer``: one aggregation pass over
all columns, partial sums per task, and a fitted model that can be saved with
the rest of a pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import Imputer, ImputerModel
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.functions import strip_white, to_decimal

UNKNOWN = "unknown"


def fill_unknown(df: DataFrame, cols: Sequence[str], token: str = UNKNOWN) -> DataFrame:
    """Replace null categories with a token; present values stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(token)) for c in cols})


def as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double so that means are never truncated."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def mean_imputer(cols: Sequence[str]) -> Imputer:
    """An estimator that replaces null and NaN by the column mean, in place."""
    return Imputer(strategy="mean", inputCols=list(cols), outputCols=list(cols))


def fit_means(df: DataFrame, cols: Sequence[str]) -> ImputerModel:
    """Learn the mean of each column over values that are neither null nor NaN.

    Fails, naming the column, when a column has no such value.
    """
    return mean_imputer(cols).fit(as_double(df, cols))


def with_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows, and one more with 0 in the columns that have no value at all, so that all means exist."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNotNull() & ~F.isnan(c), 1)).alias(c) for c in cols]).first()
    empty = [c for c in cols if not counts[c]]
    if not empty:
        return df
    row = df.sparkSession.range(1).select(*[
        F.lit(0.0 if f.name in empty else None).cast(f.dataType).alias(f.name) for f in df.schema])
    return df.unionByName(row)


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null and NaN by the column mean over the same rows."""
    df = as_double(df, cols)
    return fit_means(df, cols).transform(df)


def codes_to_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read text codes as numbers: trimmed decimal text gives its value, anything else null."""
    return df.withColumns({c: to_decimal(strip_white(F.col(c))) for c in cols})


class NumericCodes(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that reads text codes as numbers in place (see ``codes_to_double``)."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return codes_to_double(dataset, self.getInputCols())
