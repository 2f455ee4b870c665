"""Column expressions: pure JVM-side building blocks used by the operators."""

from parcelcast.functions.text import (
    NUMBER,
    NUMBER_PATTERN,
    clean_line,
    first_field,
    is_decimal,
    is_digits,
    is_finite,
    month_of_year,
    nan_to_null,
    strip_bom,
    strip_white,
    to_decimal,
    to_real_date,
    utc_date,
    year_month,
)

__all__ = [
    "NUMBER",
    "NUMBER_PATTERN",
    "clean_line",
    "first_field",
    "is_decimal",
    "is_digits",
    "is_finite",
    "month_of_year",
    "nan_to_null",
    "strip_bom",
    "strip_white",
    "to_decimal",
    "to_real_date",
    "utc_date",
    "year_month",
]
