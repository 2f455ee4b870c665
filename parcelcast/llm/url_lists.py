"""Which captured pages stood on a URL list when they were fetched.

List maintenance is a log of dated changes: a host is put on a list, taken off, put on again. The
log becomes validity intervals, and an as-of join finds for every capture the entries of its host
and of the domains above it that were in force on the day it was fetched. Captures are first
reduced to distinct pairs of host and day, so a host with a third of all captures costs a few
hundred rows in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: The longest host name that the domain name system allows.
LONGEST_HOST = 253


def host_of(url: Column) -> Column:
    """The lower-cased host of an absolute URL; null if there is none or it is too long for one.

    What stands before the last @ is user data. A numeric address in brackets keeps them.
    """
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#:@\[\]\s]+)", 1)
    host = F.rtrim(F.lower(host), F.lit("."))
    return F.when((host != "") & (F.length(host) <= LONGEST_HOST), host)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, host, valid_from, valid_until) from ``changes`` (list, host, listed boolean, day date).

    An entry holds from the day it is listed until the day before it is taken off; an open one has no
    end. If a host is listed and taken off on one day, listing wins. Changes with a null are left
    out, repeated ones count once.
    """
    changes = changes.select("list", F.rtrim(F.lower("host"), F.lit(".")).alias("host"), "listed", "day").dropna()
    daily = changes.groupBy("list", "host", "day").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("list", "host").orderBy("day")
    turns = daily.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed <> before")
    turns = turns.withColumn("valid_until", F.lead("day").over(history))
    return turns.where("listed").select("list", "host", F.col("day").alias("valid_from"), "valid_until")


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_on date, ...) with their ``host`` and the ``lists`` they stood on.

    ``lists`` is sorted, and empty if no entry was in force, if the URL has no host or if the day is
    unknown. The other columns stay, but columns of these two names are replaced.
    """
    captures = captures.withColumn("host", host_of(F.col("url"))).drop("lists")
    asked = captures.select("host", "fetched_on").dropna().distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = asked.select(F.col("host").alias("asked"), F.col("fetched_on").alias("day"), F.explode(above).alias("host"))
    entries = validity_intervals(changes)
    in_force = (F.col("valid_from") <= F.col("day")) & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until")))
    found = asked.join(entries, "host").where(in_force).groupBy("asked", "day").agg(
        F.sort_array(F.collect_set("list")).alias("lists"))
    # Columns are told apart by their table, so captures may have columns of any name.
    same = (F.col("capture.host") == F.col("found.asked")) & (F.col("capture.fetched_on") == F.col("found.day"))
    joined = captures.alias("capture").join(found.alias("found"), same, "left")
    return joined.select("capture.*", F.coalesce("found.lists", F.array().cast("array<string>")).alias("lists"))
