"""How the sources of a language differ in their words.

Only terms that stand in several documents of a language tell its sources apart, and most terms
don't. They are found by iceberg refinement over prefixes: the first pass counts in how many documents
a term begins with each short run of bytes. Prefixes below the threshold are discarded, since no longer
one can reach it. The next pass extends the others, until only whole terms remain. Rare terms, most of
any vocabulary, are thus never counted in full.

Tasks learn from a bitmap of fixed size which prefixes are left. Prefixes that share a bit with a
frequent one pass as well; the exact count of whole terms at the end removes them.

The counts then become smoothed shares, in integers throughout. Terms are dealt to cells of bounded
size, and each cell compares all sources of its language for its own terms.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from parcelcast.llm.storage import small_side, stored
from parcelcast.llm.text import texts
from parcelcast.sources.tables import read_table

LEAST_DOCUMENTS = 3
#: Bytes of the prefixes that are counted before whole terms are.
PREFIXES = (4, 12)
TERM_RANKS = 200
UNIT = 1_000_000_000
#: Bits of the bitmap that tells which prefixes are left. Spark fills it in rows of ROW_BITS.
BITMAP_BITS = 2**26
ROW_BITS = 2**15
#: A task passes its counts on when it holds so many keys or has read so many bytes since.
KEYS_COUNTED = 800_000
BYTES_READ = 100_000_000
CELL_ROWS = 500_000
ENTRIES_AT_ONCE = 1_000_000
#: Stands between a language and a prefix.
GAP = b"\0"

_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
_COUNTS = "lang string, source string, term binary, documents bigint, n bigint"


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _left(keys: Iterable[bytes], language: str, bits: bytes, size: int) -> list[bytes]:
    """The terms or prefixes of a language whose first ``size`` bytes are left in the bitmap."""
    start, left = zlib.crc32(language.encode() + GAP), []
    for key in keys:
        bit = zlib.crc32(key[:size], start) % BITMAP_BITS
        if bits[bit >> 3] >> (bit & 7) & 1:
            left.append(key)
    return left


def _counted(bitmap: Broadcast | None, before: int, size: int | None):
    """In how many documents of a language each prefix of ``size`` bytes begins a term.

    Only terms whose first ``before`` bytes are left count; a shorter term is its own prefix. With
    None for ``size`` whole terms are counted for each source, and their places as well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value.tobytes() if bitmap else None
        documents: defaultdict[tuple[str, str | None], Counter[bytes]] = defaultdict(Counter)
        # Places beyond the first in their document. Most terms have none.
        more: defaultdict[tuple[str, str | None], defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        keys = read = 0

        def counts() -> Iterator[pa.RecordBatch]:
            for (language, source), n in documents.items():
                # Looked up here, a term costs one lookup for all of its documents.
                own = _left(n, language, bits, before) if bits else list(n)
                in_documents = pa.array(map(n.__getitem__, own), pa.int64())
                again = more[language, source]
                all_places = pa.nulls(len(own), pa.int64()) if size else pc.add(in_documents, pa.array((again.get(term, 0) for term in own), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(language, pa.string()), len(own)), pa.repeat(pa.scalar(source, pa.string()), len(own)),
                     pa.array(own, pa.binary()), in_documents, all_places],
                    ["lang", "source", "term", "documents", "n"])

        for batch in batches:
            names = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
            for (language, source), text in zip(names, texts(batch["text"]), strict=True):
                name = language, None if size else source
                counter, again = documents[name], more[name]
                keys -= len(counter) + len(again)
                if size:
                    counter.update({term[:size] for term in set(terms(text))})
                else:
                    own = Counter(terms(text))
                    counter.update(own.keys())
                    for term, n in own.items():
                        if n > 1:
                            again[term] += n - 1
                keys += len(counter) + len(again)
                read += len(text)
                if keys >= KEYS_COUNTED or read >= BYTES_READ:
                    yield from counts()
                    documents.clear()
                    more.clear()
                    keys = read = 0
        yield from counts()

    return count


def _bitmap(prefixes: DataFrame) -> np.ndarray:
    """The bits of (lang, term); a bounded number of bytes, whatever the number of rows."""
    # Spark numbers the bits of its bitmaps from 1.
    bit = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(GAP), "term")) % BITMAP_BITS + 1
    rows = prefixes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():
        at = (row["row"] - 1) * ROW_BITS // 8
        bitmap[at : at + ROW_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, prefixes: tuple[int, ...] = PREFIXES) -> DataFrame:
    """(lang, term, n, sources) of the terms in at least ``least`` of a language's documents.

    ``docs`` has (lang, source, text) without nulls in the first two. ``n`` is the number of places,
    and ``sources`` has it for each source that uses the term.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("lang", "source", "text")
    bitmap, before = None, 0
    for size in prefixes:
        counts = docs.mapInArrow(_counted(bitmap, before, size), _COUNTS).groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
        found = _bitmap(counts.where(F.col("documents") >= least))
        if bitmap:
            bitmap.destroy()
        bitmap, before = context.broadcast(found), size
    # Tasks have added up their own counts already. Dealt by term, the rest is added up in one place.
    counts = docs.mapInArrow(_counted(bitmap, before, None), _COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    found = counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return found.where(F.col("documents") >= least).select("lang", F.col("term").cast("string").alias("term"), "n", "sources")


def _share(count: Column | str, total: str, kept: str) -> Column:
    """The smoothed share of a term in units of 1 / UNIT, at least 1."""
    return F.expr(f"1 + cast({UNIT} as decimal(10,0)) * cast({count} + 1 as decimal(19,0)) div cast(greatest({total} + {kept}, 1) as decimal(19,0))")


def _compared(rows: pa.Table, groups: pa.Table) -> pa.Table:
    """For each two sources of a language the divergence over the terms of one cell."""
    base = groups["share"].to_numpy()
    column = pc.index_in(rows["source"], value_set=groups["source"].combine_chunks()).to_numpy()
    line = rows["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(line, kind="stable")
    line, column, share = line[order], column[order], rows["share"].to_numpy()[order]
    lines = int(line[-1]) + 1 if len(line) else 0
    total = np.zeros((len(base), len(base)), dtype=np.int64)
    step = max(1, ENTRIES_AT_ONCE // max(1, len(base)))
    for first in range(0, lines, step):
        own = slice(*np.searchsorted(line, (first, first + step)))
        shares = np.tile(base, (min(step, lines - first), 1))
        shares[line[own] - first, column[own]] = share[own]
        for k in range(len(base)):
            apart = shares - shares[:, k : k + 1]
            total[k] += (apart * apart // shares).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(base), dtype=bool))
    names = groups["source"]
    return pa.table({"lang": pa.repeat(groups["lang"][0], len(one)) if len(one) else pa.array([], pa.string()),
                     "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": total[one, other]})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, term_ranks: int = TERM_RANKS) -> DataFrame:
    """How far each source of a language is from the others, and by which terms it stands out.

    Columns: lang, source, part, item, value, rank. In part ``pair`` the item is each other source of
    the language, in part ``term`` each of the ``term_ranks`` terms that the source uses most above
    the language's average. A value is the squared difference of two smoothed shares over the second
    of them, summed over all kept terms in part ``pair``; ranks go from the largest value down, ties by item.

    A null language, source or text counts as an empty one. A language without kept terms has values
    of 0 in part ``pair`` only; a language with one source has no pairs. Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(kept_terms(docs, least), "terms")
    used = kept.select("lang", "term", F.col("n").alias("n_all"), F.inline("sources"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("total_all"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(F.broadcast(languages), "lang", "left")
    groups = stored(groups.fillna(0), "sources")
    shares = used.join(small_side(groups), ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "kept").alias("share"), _share("n_all", "total_all", "kept").alias("average"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    above = shares.where("share > average").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - average) * (share - average) div average").alias("value"))
    above = above.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= term_ranks)

    cells = 1 + used.count() // CELL_ROWS
    cell = F.pmod(F.xxhash64("term"), F.lit(cells)).cast("int").alias("cell")
    bases = groups.select("lang", "source", _share("0", "total", "kept").alias("share"), F.explode(F.expr(f"sequence(0, {cells - 1})")).alias("cell"))
    pairs = shares.select("lang", "source", "term", "share", cell).groupBy("lang", "cell").cogroup(bases.groupBy("lang", "cell"))
    pairs = pairs.applyInArrow(_compared, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return pairs.union(above)


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


#: The same rows in DuckDB.
SOURCE_DIVERGENCE_SQL = f"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
places AS (
  SELECT doc, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM places GROUP BY ALL HAVING count(DISTINCT doc) >= {LEAST_DOCUMENTS}),
languages AS (SELECT lang, count(*) AS kept, sum(n) AS total FROM kept GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM d),
counts AS (SELECT lang, source, term, count(*) AS n FROM places JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
         1 + ({UNIT}::HUGEINT * (coalesce(c.n, 0) + 1)) // (coalesce(t.total, 0) + l.kept)::HUGEINT AS p,
         1 + ({UNIT}::HUGEINT * (k.n + 1)) // (l.total + l.kept)::HUGEINT AS average
  FROM sources s JOIN kept k USING (lang) JOIN languages l USING (lang)
  LEFT JOIN totals t USING (lang, source) LEFT JOIN counts c ON (c.lang, c.source, c.term) = (s.lang, s.source, k.term)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON (p.lang, p.source, p.item) = (a.lang, a.source, b.source)
  UNION ALL
  SELECT lang, source, 'term', term, (p - average) * (p - average) // average FROM shares WHERE n > 0 AND p > average),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= {TERM_RANKS}
"""
