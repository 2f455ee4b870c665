"""Training documents that repeat benchmark texts word for word.

Each batch of documents is a shard with a suffix array of its own. Every benchmark suffix is
looked up there by binary search, which gives all places where its window (its first ``window``
words, or a whole shorter item) stands, and the longest verbatim match in each document. Words
that no benchmark text has become 0 and end a suffix, so only stretches of benchmark words are
sorted. Documents are read once and never shuffled.

The benchmark reaches the executors in blocks of at most about BLOCK_CHARS characters, one pass
over the documents' texts for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parcelcast.llm.suffixes import bounds, compared, suffix_array
from parcelcast.llm.text import plain_words, texts
from parcelcast.sources.tables import read_table

WINDOW = 10
BLOCK_CHARS = 32_000_000
SHARD_BYTES = 2_000_000
MATCHES = "struct<n_words:bigint,longest:bigint,items:array<string>,spans:array<struct<start:bigint,length:bigint>>>"
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_MATCHES = pa.struct([("n_words", pa.int64()), ("longest", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(_SPAN))])


@dataclass
class BenchmarkBlock:
    """Some benchmark texts as word numbers, their suffixes in order, and their distinct windows."""

    numbers: dict[bytes, int]
    tokens: np.ndarray
    array: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holders: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> BenchmarkBlock:
        numbers: dict[bytes, int] = {}
        tokens: list[int] = []
        windows: dict[tuple[int, ...], tuple[int, set[str]]] = {}
        for name, text in items:
            own = [numbers.setdefault(w, len(numbers) + 1) for w in plain_words(text)]
            for k in range(max(1, len(own) - window + 1) if own else 0):
                windows.setdefault(tuple(own[k : k + window]), (len(tokens) + k, set()))[1].add(name)
            tokens += [*own, 0]
        array = np.array([*tokens, 0], dtype=np.int32)
        places = np.flatnonzero(array)
        return cls(numbers, array, suffix_array(array, places, len(array)),
                   np.array([at for at, _ in windows.values()], dtype=np.int64),
                   np.array([len(w) for w in windows], dtype=np.int64),
                   [sorted(names) for _, names in windows.values()])

    def matches(self, shard: list[bytes], before: list[dict | None]) -> list[dict]:
        """MATCHES of each text, with what earlier blocks found in it."""
        docs = [plain_words(text) for text in shard]
        sizes = np.array([len(d) for d in docs], dtype=np.int64)
        ends = np.cumsum(sizes + 1)
        tokens = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, dtype=np.int32)
        for words, end in zip(docs, ends, strict=True):
            tokens[end - len(words) - 1 : end - 1] = [self.numbers.get(w, 0) for w in words]
        marks = np.zeros(len(tokens) + 1, dtype=np.int64)
        for old, end, size in zip(before, ends, sizes, strict=True):
            for span in (old or {}).get("spans") or []:
                marks[end - 1 - size + span["start"]] += 1
                marks[end - 1 - size + span["start"] + span["length"]] -= 1
        items = [set((old or {}).get("items") or []) for old in before]
        longest = np.array([(old or {}).get("longest") or 0 for old in before], dtype=np.int64)
        at, which = self._occurrences(tokens)
        if len(at):
            np.add.at(marks, at, 1)
            np.add.at(marks, at + self.lengths[which], -1)
            owner = np.searchsorted(ends, at, side="right")
            np.maximum.at(longest, owner, self._longest(tokens, np.asarray(at)))
            for key in np.unique(owner * len(self.starts) + which).tolist():
                items[key // len(self.starts)].update(self.holders[key % len(self.starts)])
        hit = np.concatenate([[0], np.cumsum(marks[:-1]) > 0, [0]]).astype(np.int8)
        change = np.diff(hit)
        opens, closes = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        owner = np.searchsorted(ends, opens, side="right")
        spans: list[list[dict]] = [[] for _ in docs]
        for o, start, stop in zip(owner.tolist(), opens.tolist(), closes.tolist(), strict=True):
            spans[o].append({"start": start - int(ends[o] - 1 - sizes[o]), "length": stop - start})
        return [{"n_words": n, "longest": far, "items": sorted(names), "spans": found}
                for n, far, names, found in zip(sizes.tolist(), longest.tolist(), items, spans, strict=True)]

    def _occurrences(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of a window, and the window's number."""
        places = np.arange(len(tokens))
        stops = np.where(tokens == 0, places, len(tokens))
        run = np.minimum.accumulate(stops[::-1])[::-1] - places
        shortest = int(self.lengths.min(initial=WINDOW))
        inside = np.zeros(len(tokens) + 1, dtype=np.int64)
        begins = np.flatnonzero((run >= shortest) & np.r_[True, tokens[:-1] == 0])
        np.add.at(inside, begins, 1)
        np.add.at(inside, begins + run[begins] + 1, -1)
        kept = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
        if not len(kept) or not len(self.starts):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        padded = np.r_[tokens[kept], 0]
        array = suffix_array(padded, np.flatnonzero(run[kept] >= shortest), int(self.lengths.max()))
        low = bounds(self.tokens, self.starts, self.lengths, padded, array, after=False)
        high = bounds(self.tokens, self.starts, self.lengths, padded, array, after=True)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        offsets = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return kept[array[low[which] + offsets]], which

    def _longest(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Words of the longest benchmark run that begins at each place."""
        whole = np.full(len(at), len(self.tokens), dtype=np.int64)
        entry = bounds(tokens, at, whole, self.tokens, self.array, after=False)
        sides = []
        for side in (entry - 1, entry):
            neighbour = self.array[np.clip(side, 0, len(self.array) - 1)]
            sides.append(compared(tokens, at, self.tokens, neighbour, whole)[1])
        return np.maximum(*sides)


def _blocks(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[BenchmarkBlock]:
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    items = items.where("id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + chars // BLOCK_CHARS
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(count)) == block)
        yield BenchmarkBlock.of([(r.id, r.text.encode()) for r in part.toLocalIterator()], window)


def _search(block: Broadcast):
    @F.arrow_udf(MATCHES)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, before in batches:
            found, shard, first, size = [], [], 0, 0
            for at, value in enumerate(texts(batch)):
                shard.append(value)
                size += len(value)
                if size >= SHARD_BYTES or at == len(batch) - 1:
                    found += block.value.matches(shard, before[first : at + 1].to_pylist())
                    shard, first, size = [], at + 1, 0
            yield pa.array(found, _MATCHES)

    return search


def verbatim_matches(
    text: Column, benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text"
) -> Column:
    """What each text repeats of the benchmark: a column of type MATCHES.

    ``spans`` are the stretches of words (from 0) covered by benchmark windows, ``items`` the
    benchmark ids with such a window, ``longest`` the words of the longest verbatim match. Null and
    blank texts have no words and no match; benchmark rows without id or text are left out; rows
    that repeat an id count as one item.
    """
    context = benchmark.sparkSession.sparkContext
    found = F.lit(None).cast(MATCHES)
    for block in _blocks(benchmark, window, id_col, text_col):
        found = _search(context.broadcast(block))(text, found)
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window; columns stay as they are."""
    found = verbatim_matches(docs[text_col], benchmark, window)
    return docs.where(F.size(found["spans"]) == 0)


def run_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark texts, and in which of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = verbatim_matches(docs["text"], read_table(spark, tables_dir, "benchmark"))
    found = docs.select("doc_id", found.alias("m")).select("doc_id", "m.*")
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "longest")
