"""Parsing raw CSV export lines held as (file_name, line_no, line) rows.

Lines are parsed with Spark's own CSV reader expression (``from_csv``), so the
work stays in the JVM and splits with the table. A quote-aware field count
(commas left after removing quoted spans) tells exact-width lines from
truncated or over-long ones, which the reader alone would pad or cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions import (
    clean_line,
    first_field,
    is_decimal,
    is_digits,
    strip_bom,
    strip_white,
    to_decimal,
    to_real_date,
)
from parcelcast.schema import PROPERTY_COLUMNS, PROPERTY_HEADER_FIRST_FIELD, PROPERTY_TYPES

LINE_KEYS = ["file_name", "line_no"]
CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}


def field_count(text: Column) -> Column:
    """Number of CSV fields in a line; commas inside fields that start with a quote don't count."""
    unquoted = F.regexp_replace(text, r'(^|,)"(?:[^"]++|"")*+("|\z)', "$1")
    return F.size(F.split(unquoted, ",", -1))


def csv_fields(text: Column, width: int) -> list[Column]:
    """The first ``width`` CSV fields of a line as text (missing fields null)."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(text, schema, CSV_OPTIONS)
    return [parsed[f"f{i}"] for i in range(width)]


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def property_line_kinds(lines: DataFrame) -> DataFrame:
    """Lines with the text cleaned of a BOM and a trailing CR, and their kind.

    kind: 'empty', 'header' (first field 'parcelid') or 'data'.
    """
    text = clean_line("line")
    kind = (F.when(text == "", "empty")
            .when(first_field(text) == PROPERTY_HEADER_FIRST_FIELD, "header")
            .otherwise("data"))
    return lines.withColumn("_text", text).withColumn("_kind", kind)


def bind_property_fields(df: DataFrame, typed: bool) -> list[Column]:
    """Bind the first 58 fields of ``_text`` to the property columns.

    Empty fields are null. Typed: doubles from decimal text only, the parcel from
    ASCII digits only; everything else stays text.
    """
    out = []
    for name, field in zip(PROPERTY_COLUMNS, csv_fields(F.col("_text"), len(PROPERTY_COLUMNS))):
        field = _empty_to_null(field)
        if typed and PROPERTY_TYPES[name] == "double":
            field = to_decimal(field)
        elif typed and PROPERTY_TYPES[name] == "bigint":
            field = F.when(is_digits(field), field.try_cast("bigint"))
        out.append(field.alias(name))
    return out


def scan_property_lines(lines: DataFrame, typed: bool) -> DataFrame:
    """Every data line bound by position to the 58 columns (as text or typed)."""
    df = property_line_kinds(lines).where(F.col("_kind") == "data")
    return df.select(*LINE_KEYS, *bind_property_fields(df, typed))


def classify_property_lines(lines: DataFrame) -> DataFrame:
    """Every line with a status, a reason and typed fields.

    Status: 'skipped' for empty and header lines; 'accepted' for exactly 58 fields
    and a first field of ASCII digits; 'rejected' otherwise.
    """
    df = property_line_kinds(lines)
    n = field_count(F.col("_text"))
    # The same parse as the bound fields, so Spark evaluates it once per line.
    first = csv_fields(F.col("_text"), len(PROPERTY_COLUMNS))[0]
    reason = (F.when(n != len(PROPERTY_COLUMNS), F.format_string("%d fields, expected 58", n))
              .when(~is_digits(first), F.lit("parcel is not a string of digits"))
              .when(first.try_cast("bigint").isNull(), F.lit("parcel number is too large")))
    status = (F.when(F.col("_kind") != "data", "skipped")
              .when(reason.isNull(), "accepted").otherwise("rejected"))
    return df.select(*LINE_KEYS, "line", status.alias("status"),
                     F.when(F.col("_kind") == "data", reason).alias("reason"),
                     *bind_property_fields(df, typed=True))


# ---- sale lines ----------------------------------------------------------------------

SALE_FIELDS = ["parcel_id", "logerror", "transaction_date"]


def classify_sale_lines(lines: DataFrame) -> DataFrame:
    """Every sale line with a status, a reason and typed fields.

    Status: 'skipped' for empty and header lines; 'accepted' when the line splits at
    every comma into exactly three fields: digits for the parcel, a finite decimal
    label and a real calendar date written YYYY-MM-DD, each taken without
    surrounding white space; 'rejected' otherwise.
    """
    text = clean_line("line")
    df = lines.withColumn("_text", text)
    skipped = (F.col("_text") == "") | (first_field(F.col("_text")) == PROPERTY_HEADER_FIRST_FIELD)
    parts = F.split(F.col("_text"), ",", -1)
    parcel, label, day = [strip_white(F.get(parts, i)) for i in range(3)]
    value = to_decimal(label)
    date = to_real_date(day)
    parcel_id = F.when(is_digits(parcel), parcel.try_cast("bigint"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    reason = (F.when(F.size(parts) != 3, F.format_string("%d fields, expected 3", F.size(parts)))
              .when(parcel_id.isNull(), F.lit("parcel is not a string of digits"))
              .when(~finite, F.lit("label is not a finite number"))
              .when(date.isNull(), F.lit("date is not a real YYYY-MM-DD date")))
    status = F.when(skipped, "skipped").when(reason.isNull(), "accepted").otherwise("rejected")
    return df.select(*LINE_KEYS, "line", status.alias("status"),
                     F.when(~skipped, reason).alias("reason"),
                     parcel_id.alias("parcel_id"), value.alias("logerror"),
                     date.alias("transaction_date"))


# ---- position-based pruning ----------------------------------------------------------

def prune_lines_by_position(lines: DataFrame, kept_59, kept_other, names) -> DataFrame:
    """Cut each line at every comma (quotes ignored) and keep fields by position.

    Lines are stripped of surrounding white space; empty lines and header lines
    are skipped. Lines with 59 pieces use ``kept_59``, all others ``kept_other``;
    a position past the end gives null.
    """
    text = strip_white("line")
    df = lines.withColumn("_text", text).where(
        (F.col("_text") != "")
        & (first_field(strip_bom(F.col("_text"))) != PROPERTY_HEADER_FIRST_FIELD))
    parts = F.split(F.col("_text"), ",", -1)
    wide = F.size(parts) == 59
    fields = [F.when(wide, F.get(parts, a)).otherwise(F.get(parts, b)).alias(n)
              for a, b, n in zip(kept_59, kept_other, names)]
    return df.select(*LINE_KEYS, *fields)
