"""Leaving out rows that a join cannot match, before the join moves them.

A table of all homes is much larger than the part of it that has sales, and a join by
shuffle moves all of its rows and columns. Which keys the other side holds fits into a
bitmap of bounded size, which every task can look up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 16
#: Tasks hold two bytes for eight bits, 64 MB at most. Spark builds bitmaps in rows of the least size.
MOST_BITS = 2**28
LEAST_BITS = 2**15


def with_possible_match(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """The rows of ``df`` without most of those whose ``key`` is no ``other_key`` of ``other``.

    No row that has a match is lost. Some rows without one stay, as different keys can share a bit.
    Keys are whole numbers or text. A stream's keys are not known beforehand, so it leaves nothing out.
    """
    if other.isStreaming or df.schema[key].dataType != other.schema[other_key].dataType:
        return df
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (other.count() * BITS_PER_ROW).bit_length()))

    def place(column: str) -> Column:
        # Spark numbers the bits of its bitmaps from 1.
        return F.pmod(F.xxhash64(F.col(column)), F.lit(bits)) + 1

    places = other.where(F.col(other_key).isNotNull()).select(place(other_key).alias("place"))
    bitmap = places.groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    # Bytes in an array are found much faster than those of a binary value.
    characters = F.split(F.decode("_bits", "ISO-8859-1"), "")
    bitmap = bitmap.select("_bucket", F.transform(characters, lambda c: F.ascii(c).cast("smallint")).alias("_bytes"))
    position = F.bitmap_bit_position(place(key))
    is_set = F.getbit(F.get("_bytes", F.shiftright(position, 3).cast("int")), position.bitwiseAND(7).cast("int")) == 1
    return df.join(F.broadcast(bitmap), (F.bitmap_bucket_number(place(key)) == F.col("_bucket")) & is_set, "left_semi")
