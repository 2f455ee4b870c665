"""Groups of documents with nearly the same word shingles.

A document's set holds the hashes of its runs of ``words_each`` words. Two documents are linked
if their sets' Jaccard similarity is at least ``percent`` / 100, and a group is what links
connect. The steps, each reading what the one before stored:

1. Every text becomes a digest of its set and the band hashes of a fast similarity sketch.
2. Equal sets form a class. Only its smallest document goes on, so thousands of copies cost
   one row from here on.
3. Documents that share a band hash fall into one family. Bands are cut to the threshold, so that
   a pair at it shares none with a probability of 4 in 100,000 at most.
4. Families are the places to look, not groups yet. Inside a family, full sets are compared.
   In a family of many documents, each is first compared with the family's hub, the one that
   shares most bands. Those alike are connected through it and never compared with each other,
   so thousands of edited copies of one text cost one comparison each.
   The others meet everything in their family. Large families are cut into blocks by volume,
   and each pair of blocks is one bounded task.
5. Confirmed links are connected into groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelcast.llm.graph import components
from parcelcast.llm.sketching import band_keys, shingle_set, sketches
from parcelcast.llm.storage import small_side, stored
from parcelcast.llm.text import texts
from parcelcast.sources.tables import read_table

COORDINATES = 256
MISSED = 4e-5
SETS_AT_ONCE = 500
BLOCK_SHINGLES = 500_000
#: Families of fewer documents are compared without a hub; the groups are the same.
MEMBERS_WITH_HUB = 200


def banding(percent: int) -> tuple[int, int]:
    """How many bands of how many coordinates miss a pair at the threshold with MISSED at most.

    Bands are as long as COORDINATES allow, since longer ones bring fewer unlike pairs together.
    """
    alike = min(percent, 99) / 100
    for each in range(COORDINATES, 0, -1):
        # log1p keeps the tiny chance that a long band is equal.
        bands = math.ceil(math.log(MISSED) / math.log1p(-(alike**each))) if alike**each > 1e-9 else COORDINATES + 1
        if bands * each <= COORDINATES or each == 1:
            return bands, each


def _signatures(words_each: int, percent: int):
    bands, each = banding(percent)
    kind = "struct<n_shingles:bigint,digest:binary,bands:array<bigint>>"

    @F.arrow_udf(kind)
    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for start in range(0, len(batch), SETS_AT_ONCE):
                sets = [shingle_set(t, words_each) for t in texts(batch.slice(start, SETS_AT_ONCE))]
                keys = band_keys(sketches(sets, bands * each), bands).view(np.int64)
                parts.append(pa.StructArray.from_arrays([
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                             pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32),
                                             pa.array(keys.ravel())),
                ], ["n_shingles", "digest", "bands"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
                ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    return signatures


def _full_sets(words_each: int):
    @F.arrow_udf("binary")
    def full_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_set(t, words_each).tobytes() for t in texts(batch)], pa.binary())

    return full_sets


def _alike(percent: int):
    @F.arrow_udf("boolean")
    def alike(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for some, others in batches:
            yield pa.array([linked(_as_set(a), _as_set(b), percent) for a, b in zip(some, others)], pa.bool_())

    return alike


def _as_set(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype=np.uint64)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two full sets are similar enough."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def confirmed_links(
    ids: list[int], sets: list[np.ndarray], percent: int, connected: list[bool] | None = None
) -> list[tuple[int, int]]:
    """Links that connect whatever the given sets' similarities connect, each to the group's smallest id.

    Groups are walked one by one: each set that a group reaches is compared with all sets not yet in
    a group at once, by counting the elements they share. Those marked as ``connected`` are one
    group from the start, whose own links are not repeated.
    """
    if not ids:
        return []
    order = np.argsort(ids)
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    together = np.flatnonzero(np.asarray(connected)[order]) if connected is not None else np.empty(0, dtype=np.int64)
    sizes = np.array([len(s) for s in sets])
    _, elements, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An element of a single set is shared by no pair.
    own = [e[holders[e] > 1] for e in np.split(elements, np.cumsum(sizes)[:-1])]
    asked = np.zeros(len(holders), dtype=np.int32)
    reached = np.zeros(len(ids), dtype=bool)
    links, left = [], None
    for first in range(len(ids)):
        if reached[first]:
            continue
        waiting, new = [], np.array([first])
        while len(new) or waiting:
            if len(np.intersect1d(new, together)):
                new = np.union1d(new, together)
                links += [(ids[i], ids[first]) for i in together[:1] if i != first]
                links += [(ids[i], ids[first]) for i in np.setdiff1d(new, together) if i != first]
                together = together[:0]
            else:
                links += [(ids[i], ids[first]) for i in new if i != first]
            reached[new] = True
            waiting += new.tolist()
            if left is None or 2 * np.count_nonzero(reached[left]) > len(left):
                left = np.array([i for i in np.flatnonzero(~reached) if len(own[i])], dtype=np.int64)
                joined = np.concatenate([own[i] for i in left]) if len(left) else None
                begins = np.cumsum([0, *(len(own[i]) for i in left[:-1])])
            if not len(left):
                break
            i = waiting.pop()
            asked[own[i]] = 1
            shared = np.add.reduceat(asked[joined], begins)
            asked[own[i]] = 0
            alike = 100 * shared >= percent * (sizes[left] + sizes[i] - shared)
            new = left[alike & ~reached[left]]
    return links


def _hubs(classes: DataFrame, families: DataFrame) -> DataFrame:
    """(component, hub) of each family with many members: who shares most bands with the others."""
    crowded = families.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") >= MEMBERS_WITH_HUB)
    crowded = families.join(small_side(stored(crowded.select("component"), "crowded")), "component")
    banded = classes.join(crowded, F.col("first") == F.col("id")).select("component", "id", F.explode("bands").alias("band"))
    sharing = banded.groupBy("component", "band").agg(F.count("*").alias("sharing"))
    score = banded.join(sharing, ["component", "band"]).groupBy("component", "id").agg(F.sum("sharing").alias("score"))
    return score.groupBy("component").agg(F.max_by("id", F.struct("score", -F.col("id"))).alias("hub"))


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, words_each: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    ``component_id`` is the group's smallest id and ``kept`` marks its document. Null, empty and
    blank texts have an empty set, are linked with nothing and stay. Rows that repeat an id are the
    same document. A row without an id has no group and stays. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = docs.select("id", _signatures(words_each, percent)("text").alias("s")).select("id", "s.*")
    marked = stored(marked, "signatures")
    linked = marked.where("n_shingles > 0 and id is not null")
    classes = linked.groupBy("digest").agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"))
    classes = stored(classes, "classes")

    banded = classes.select("first", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first").alias("b"), F.max("first").alias("last"))
    shared = shared.where("b <> last").drop("last")
    meets = banded.join(shared, "band").select(F.col("first").alias("a"), "b")
    families = stored(components(meets), "families").withColumnsRenamed({"node": "id"})

    members = docs.join(small_side(families), "id").dropDuplicates(["id"])
    members = stored(members.select("component", "id", _full_sets(words_each)("text").alias("full")), "members")

    hubs = _hubs(classes, families).join(members.drop("component"), F.col("hub") == F.col("id"))
    hubs = stored(hubs.select("component", "hub", F.col("full").alias("hub_full")), "hubs")
    near_hub = members.join(hubs, "component").where(_alike(percent)("full", "hub_full"))
    near_hub = stored(near_hub.select("id", "hub"), "near-hub")
    members = members.join(small_side(near_hub), "id", "left").withColumn("near", F.col("hub").isNotNull())

    # Blocks of those near the hub come after the others' blocks and do not meet each other.
    volume = F.length("full") / (8 * BLOCK_SHINGLES)
    blocks = members.groupBy("component").agg(
        F.ceil(F.coalesce(F.sum(F.when(~F.col("near"), volume)), F.lit(0))).alias("others"),
        F.ceil(F.coalesce(F.sum(F.when(F.col("near"), volume)), F.lit(0))).alias("nears"))
    place = F.xxhash64("id")
    own = F.when(F.col("near"), F.col("others") + F.pmod(place, "nears")).otherwise(F.pmod(place, "others"))
    last = F.when(F.col("near"), F.col("others")).otherwise(F.col("others") + F.col("nears")) - 1
    cells = members.join(blocks.where("others > 0"), "component").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    cells = cells.select("component", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"), "id", "full", "near")

    def confirm(cell: pa.Table) -> pa.Table:
        sets = [_as_set(x) for x in cell["full"]]
        links = confirmed_links(cell["id"].to_pylist(), sets, percent, cell["near"].to_pylist())
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    links = cells.groupBy("component", "low", "high").applyInArrow(confirm, "a bigint, b bigint")
    links = links.union(near_hub.select("id", "hub"))
    groups = stored(components(links), "groups")

    groups = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    result = marked.drop("bands").join(groups, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return result.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` less all but one document of each group; columns stay as they are.

    Options are those of `near_duplicate_groups`.
    """
    id_col = options.get("id_col", "doc_id")
    groups = near_duplicate_groups(docs, **options)
    gone = stored(groups.where("not kept").select(id_col).distinct(), "gone")
    return docs.join(small_side(gone), docs[id_col] == gone[id_col], "left_anti")


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, a similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85, words_each=3)
