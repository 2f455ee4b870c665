"""Column profiles and screens.

Each profile is one or two aggregation passes over the table: many columns are
folded into a single ``agg`` (partial aggregation in every task, one small final
merge) instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.functions import nan_to_null


def stack_columns(df: DataFrame, cols: Sequence[str], name_col: str, value_col: str,
                  value_type: str = "string") -> DataFrame:
    """One row per (input row, column): the column's name and its value."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
             for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def row_and_key_counts(named: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """For each (name, table, key column): its row count and distinct key count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"),
               F.count_distinct(F.col(key)).alias("distinct_parcels"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_parcels")
        for name, df, key in named
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, row_count) for every non-null value of each column.

    Values compare exactly. The map-side partial count collapses a hot value in
    each task before the shuffle, so a value held by a third of the rows costs
    one row per task.
    """
    stacked = stack_columns(df, cols, "column_name", "value")
    return (stacked.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value_count, mean) over values that are neither null nor NaN."""
    aggs = []
    for c in cols:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("value_count"),
                     F.col(f"{c}__mean").alias("mean")) for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def correlation_screen(df: DataFrame, cols: Sequence[str], label: str = "logerror",
                       min_abs: float = 0.01) -> DataFrame:
    """Pearson correlation of each column with the label, flagging weak ones.

    ``n`` counts rows where both sides are neither null nor NaN; ``r`` is null when
    n < 2 or either side is constant there; ``weak`` when r is null or |r| < min_abs.
    """
    y = nan_to_null(F.col(label).cast("double"))
    aggs = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.regr_count(y, x).alias(f"{c}__n"),
            F.regr_sxy(y, x).alias(f"{c}__sxy"),
            F.regr_sxx(y, x).alias(f"{c}__sxx"),
            F.regr_syy(y, x).alias(f"{c}__syy"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for c in cols:
        denom = F.sqrt(F.col(f"{c}__sxx") * F.col(f"{c}__syy"))
        r = F.when((F.col(f"{c}__n") >= 2) & (denom > 0), F.col(f"{c}__sxy") / denom)
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             F.col(f"{c}__n").cast("bigint").alias("n"),
                             r.alias("r")))
    out = wide.select(F.inline(F.array(*rows)))
    return out.withColumn("weak", F.col("r").isNull() | (F.abs("r") < F.lit(min_abs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, NaN count, exact distinct count, min, max, mean.

    One scan and one shuffle: every cell is stacked as (column, value) with the
    values of each type kept in their own type, counted per distinct value (a
    partial count in each task first, so a hot value costs one row per task),
    and every figure is then derived from those counts. NaN and null form their
    own groups; -0.0 is counted as 0.0.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parts = []
    for kind in sorted(set(types.values())):
        cols = [c for c, t in types.items() if t == kind]
        numeric = kind in ("bigint", "int", "double", "float")
        floating = kind in ("double", "float")

        def canon(c: str):
            return F.col(c) + F.lit(0.0) if floating else F.col(c)

        pairs = [F.struct(F.lit(c).alias("column_name"), canon(c).alias("value")) for c in cols]
        counts = (df.select(F.inline(F.array(*pairs)))
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        value = F.col("value")
        present = value.isNotNull() & ~F.isnan(value) if floating else value.isNotNull()
        as_double = value.cast("double")
        none = F.lit(None).cast("double")
        stats = counts.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            (F.coalesce(F.sum(F.when(F.isnan(value), F.col("n"))), F.lit(0)) if floating
             else F.lit(0)).cast("bigint").alias("nans"),
            F.count_if(present).alias("distinct"),
            (F.min(F.when(present, as_double)) if numeric else none).alias("min_value"),
            (F.max(F.when(present, as_double)) if numeric else none).alias("max_value"),
            (F.sum(F.when(present, as_double * F.col("n")))
             / F.sum(F.when(present, F.col("n"))) if numeric else none).alias("mean"),
        )
        parts.append(stats.withColumn("data_type", F.lit(kind)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Every column gets a row, even when the table is empty.
    names = df.sparkSession.createDataFrame(list(types.items()), "column_name string, data_type string")
    out = names.join(F.broadcast(out.drop("data_type")), "column_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("column_name", "data_type",
                      F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
                      F.coalesce(F.col("nulls").cast("bigint"), zero).alias("nulls"),
                      F.coalesce(F.col("nans"), zero).alias("nans"),
                      F.coalesce(F.col("distinct").cast("bigint"), zero).alias("distinct"),
                      "min_value", "max_value", "mean")


def approx_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of each column."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct"))
            for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(column_name, p, value): approximate percentiles over non-null, non-NaN values.

    With ``accuracy`` a, the rank error is at most 1/a of the value count.
    """
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(*[
        F.percentile_approx(nan_to_null(F.col(c).cast("double")), ps, accuracy).alias(c)
        for c in cols
    ])
    rows = []
    for c in cols:
        for i, p in enumerate(probabilities):
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                                 F.col(c)[i].cast("double").alias("value")))
    return wide.select(F.inline(F.array(*rows)))
