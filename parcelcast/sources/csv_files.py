"""CSV files with a header: writing a table and reading it back unchanged.

Empty strings are written quoted and nulls as nothing, white space is kept and
quotes are escaped by doubling, so the round trip keeps null, '', padded text,
commas, quotes, line breaks and NaN exactly. On reading, only an unquoted empty field is null
(the reader's null marker is a control character that export text never holds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: A file with line breaks in its cells is read by one task, so files are kept small.
ROWS_PER_FILE = 200_000
_NULL_MARKER = "\u0000"
_COMMON = {
    "header": "true", "quote": '"', "escape": '"', "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write CSV files with one header line each; an existing folder fails unless replaced."""
    (df.write.mode("overwrite" if replace else "errorifexists")
     .options(**_COMMON, nullValue="", emptyValue='""', quoteAll="false",
              maxRecordsPerFile=ROWS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, binding fields by position to ``schema``."""
    return (spark.read.schema(schema).options(**_COMMON, nullValue=_NULL_MARKER, emptyValue="", mode="PERMISSIVE", multiLine="true",
                                              enforceSchema="true")
            .csv(path))


def read_csv_text(spark: SparkSession, path: str, names) -> DataFrame:
    """Read CSV files with a header, every field as text bound by position to ``names``.

    Codes keep their exact text ('0100' stays '0100'); an unquoted empty field is null.
    """
    from pyspark.sql.types import StringType, StructField

    schema = StructType([StructField(n, StringType(), True) for n in names])
    return read_csv(spark, path, schema)
