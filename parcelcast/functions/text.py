"""Text and number column expressions.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is a number when it matches this pattern. Text such as 'nan', 'inf',
# '0x1F', '010D' or '1_0' is not a number, whatever a language parser accepts.
# (``$`` would also match before a line terminator at the end, ``\z`` does not.)
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"^{NUMBER}\z"

BOM = "\ufeff"
WHITE = r"[ \t\r\n\f\u000B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, line feeds)."""
    return F.regexp_replace(_col(c), rf"^{WHITE}+|{WHITE}+\z", "")


def strip_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(c), f"^{BOM}", "")


def clean_line(c: Column | str) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(strip_bom(c), "\r\\z", "")


def first_field(c: Column | str) -> Column:
    """Text before the first comma (the whole text when there is none)."""
    return F.substring_index(_col(c), ",", 1)


def is_decimal(c: Column | str) -> Column:
    """True when the text is a finite decimal number; null text gives false."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_decimal(c: Column | str) -> Column:
    """The text's decimal value, or null when it is not a decimal number."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def is_digits(c: Column | str) -> Column:
    """True for a non-empty string of ASCII digits."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that averages and counts skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_real_date(c: Column | str) -> Column:
    """The date written as exactly YYYY-MM-DD; null for any other text and for days no calendar has."""
    c = _col(c)
    date = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(F.date_format(date, "yyyy-MM-dd") == c, date)


def utc_date(c: Column | str) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return F.coalesce(F.abs(_col(c)) < float("inf"), F.lit(False))


def year_month(c: Column | str) -> Column:
    """First seven characters of a date written as text ('2016-03'), unvalidated."""
    return F.substring(_col(c), 1, 7)


def month_of_year(c: Column | str) -> Column:
    """Characters 6 and 7 of a date written as text ('03'), unvalidated."""
    return F.substring(_col(c), 6, 2)
