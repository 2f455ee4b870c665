"""Sparse-format ('label index:value ...') text: parsing, validating and writing.

Parsing uses Spark's higher-order array functions, so a line is split and checked
inside the JVM; no Python runs per line.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions import NUMBER, is_decimal, strip_white



def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def parse_sparse_text(text: Column, num_slots: int) -> Column:
    """A struct (label, slots, values, reason) for one line of sparse text.

    The label and each value must be finite decimal numbers and the indices
    integers from 1 to ``num_slots`` in strictly ascending order; otherwise
    ``reason`` says why the line is rejected.
    """
    tokens = F.split(text, r"\s+")
    label_text = tokens[0]
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    well_formed = F.forall(pairs, lambda p: p.rlike(rf"^[0-9]+:{NUMBER}\z"))
    slots = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    values = F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double"))
    label = F.when(is_decimal(label_text), label_text.try_cast("double"))
    in_range = F.forall(slots, lambda s: s.isNotNull() & (s >= 1) & (s <= num_slots))
    ascending = slots == F.array_sort(F.array_distinct(slots))
    finite_values = F.forall(values, lambda v: _finite(v))
    reason = (F.when(~_finite(label), F.lit("label is not a finite number"))
              .when(~well_formed, F.lit("a token is not index:number"))
              .when(~in_range, F.lit(f"an index is outside 1..{num_slots}"))
              .when(~ascending, F.lit("indices are not strictly ascending"))
              .when(~finite_values, F.lit("a value is not finite")))
    return F.struct(label.alias("label"), slots.alias("slots"), values.alias("values"),
                    reason.alias("reason"))


def parse_sparse_lines(lines: DataFrame, num_slots: int = 28,
                       keys=("file_name", "line_no")) -> DataFrame:
    """Non-empty lines with label, slots, values and a rejection reason (null if valid)."""
    text = strip_white("line")
    df = lines.withColumn("_text", text).where(F.col("_text") != "")
    parsed = parse_sparse_text(F.col("_text"), num_slots)
    return df.select(*keys, "line", parsed.alias("p")).select(
        *keys, "line", "p.label", "p.slots", "p.values", "p.reason")


def valid_sparse_rows(lines: DataFrame, num_slots: int = 28) -> DataFrame:
    """(file_name, line_no, label, slots, values) of the lines the format allows."""
    parsed = parse_sparse_lines(lines, num_slots)
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "label", "slots", "values")


def rejected_sparse_lines(lines: DataFrame, num_slots: int = 28) -> DataFrame:
    """(file_name, line_no, line, reason) of the lines the format does not allow."""
    parsed = parse_sparse_lines(lines, num_slots)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def sparse_text(label: Column, slots: Column, values: Column) -> Column:
    """'label i:v i:v ...' with the pairs in ascending index order."""
    pairs = F.array_sort(F.arrays_zip(slots.alias("s"), values.alias("v")))
    body = F.transform(pairs, lambda z: F.concat(z["s"].cast("string"), F.lit(":"),
                                                 z["v"].cast("string")))
    return F.concat_ws(" ", label.cast("string"), body)


def write_sparse(df: DataFrame, path: str, replace: bool = False,
                 label: str = "label", slots: str = "slots", values: str = "values") -> None:
    """Write one sparse-format line per row; never appends to an existing folder."""
    out = df.select(sparse_text(F.col(label), F.col(slots), F.col(values)).alias("value"))
    out.write.mode("overwrite" if replace else "errorifexists").text(path)


def read_sparse(spark: SparkSession, path: str, num_slots: int = 28) -> DataFrame:
    """Read sparse-format text files back into (label, slots, values)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    parsed = parse_sparse_lines(lines, num_slots, keys=())
    return parsed.where(F.col("reason").isNull()).select("label", "slots", "values")


def dense_features(slots: Column, values: Column, num_slots: int = 28) -> Column:
    """A dense vector of ``num_slots`` values; an absent slot is 0.0."""
    lookup = F.map_from_arrays(slots, values)
    dense = F.transform(F.sequence(F.lit(1), F.lit(num_slots)),
                        lambda i: F.coalesce(F.try_element_at(lookup, i), F.lit(0.0)))
    return array_to_vector(dense)
