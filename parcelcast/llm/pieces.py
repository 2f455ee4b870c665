"""SentencePiece encoding and decoding of documents.

The most frequent words of all documents are encoded once each, as a lattice: every substring up
to the longest piece is joined to the piece table, the matches of a word are gathered as edges, and
a fold over them merges neighbours in the order of the pieces' scores, which is how a model of
merges segments. The resulting dictionary has a bounded size and goes to all executors. Words that
are too rare or too long for it are encoded by the model's own processor where they occur.

Spaces belong to the word that follows them, and a text is read as if a space stood before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from parcelcast.llm.storage import stored
from parcelcast.sources.tables import read_table

#: About so many words at most are encoded through the lattice.
DICTIONARY_WORDS = 2**16
#: Tasks that the lattices of these words are spread over.
DICTIONARY_PARTS = 48
LONGEST_WORD = 32
WORDS_KEPT = 20_000
WORDS_COUNTED = 50_000
TEXTS_AT_ONCE = 100
MODEL_FILE = "piece_bpe_32k.model"
WORD = re.compile(" +[^ ]*")


def words_of(text: str | None) -> list[str]:
    """The words of a text; only spaces beyond the one before each word are part of it."""
    if not text:
        return []
    if text.startswith(" ") or "  " in text:
        return [word[1:] for word in WORD.findall(" " + text)]
    return text.split(" ")


def piece_table(spark: SparkSession, model: bytes) -> DataFrame:
    """(piece, id, score) of a model, with plain spaces; control and byte pieces are left out."""
    p = SentencePieceProcessor(model_proto=model)
    rows = [(p.id_to_piece(i).replace("▁", " "), i, p.get_score(i)) for i in range(p.get_piece_size())
            if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double")


def encoded_words(words: DataFrame, pieces: DataFrame, first_byte: int) -> DataFrame:
    """(word, ids) for each distinct ``word``, by the lattice of its pieces.

    A character that is no piece becomes its UTF-8 bytes, numbered from ``first_byte``.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    spans = words.select("word", F.explode(F.expr("sequence(1, length(word))")).alias("start"))
    spans = spans.select("word", "start", F.explode(F.expr(
        f"sequence(1, least({longest}, length(word) - start + 1))")).alias("size"))
    found = spans.withColumn("piece", F.substr("word", F.col("start"), F.col("size"))).join(F.broadcast(pieces), "piece", "left")
    found = found.where("id is not null or size = 1")
    edge = F.struct("score", (-F.col("start")).alias("left"), (F.col("start") + F.col("size")).alias("stop"), "id", "size")
    lattices = found.groupBy("word").agg(F.collect_list(edge).alias("edges"))

    def merged(cuts: Column, _: Column) -> Column:
        """The cuts less the one inside the best edge that spans two neighbouring segments."""
        spanning = F.filter("edges", lambda e: (e["size"] > 1) & (F.array_position(cuts, -e["left"]) > 0)
                            & (F.array_position(cuts, e["stop"]) == F.array_position(cuts, -e["left"]) + 2))
        best = F.array_max(spanning)
        return F.when(best.isNull(), cuts).otherwise(
            F.filter(cuts, lambda cut: (cut <= -best["left"]) | (cut >= best["stop"])))

    cuts = F.aggregate(F.expr("sequence(1, length(word))"), F.expr("sequence(1, length(word) + 1)"), merged)
    lattices = lattices.select("word", "edges", cuts.alias("cuts"))
    segments = F.expr("transform(slice(cuts, 1, size(cuts) - 1), (cut, i) -> struct(cut as start, cuts[i + 1] as stop))")

    def ids(segment: Column) -> Column:
        known = F.filter("edges", lambda e: (-e["left"] == segment["start"]) & (e["stop"] == segment["stop"]))[0]["id"]
        code = F.hex(F.encode(F.substr("word", segment["start"], segment["stop"] - segment["start"]), "utf-8"))
        in_bytes = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda at: (
            F.conv(F.substr(code, at, F.lit(2)), 16, 10).cast("int") + first_byte))
        return F.when(known.isNotNull(), F.array(known)).otherwise(in_bytes)

    return lattices.select("word", F.flatten(F.transform(segments, ids)).alias("ids"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words, passed on whenever WORDS_COUNTED different ones are at hand."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        pa.default_memory_pool().release_unused()
        for text in batch.column(0):
            words = words_of(text.as_py())
            if max(map(len, words), default=0) > LONGEST_WORD:
                words = [w for w in words if len(w) <= LONGEST_WORD]
            counts.update(words)
            if len(counts) >= WORDS_COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The rows of ``counts`` (word, n) with the largest ``n``, about ``size`` at most, without sorting them.

    Frequencies are counted in steps of a sixteenth of a power of two. From the step at the edge a share
    of the words is taken, by their hashes.
    """
    step = F.floor(16 * F.log2("n")).cast("int")
    room, least, share = size, 0, 1.0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        least, share = row["step"], min(1.0, room / row["count"])
        room -= row["count"]
        if room <= 0:
            break
    at_edge = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
    return counts.where((step > least) | ((step == least) & at_edge))


class WordIds(dict):
    """Word -> ids: frequent words from the dictionary, others by the model's own processor.

    Other words are kept while there are at most WORDS_KEPT of them.
    """

    def __init__(self, processor: SentencePieceProcessor, frequent: dict[str, list[int]]) -> None:
        super().__init__(frequent)
        self.processor = processor
        self.frequent = frequent
        self.first_byte = processor.piece_to_id("<0x00>")

    def learn(self, words: set[str]) -> None:
        """Ask for the new ones of ``words`` together, which costs less than one by one."""
        if len(self) >= len(self.frequent) + WORDS_KEPT:
            self.clear()
            self.update(self.frequent)
        new = [w for w in words.difference(self) if 0 < len(w) <= LONGEST_WORD and "▁" not in w]
        if new:
            self.update(zip(new, self.processor.encode(new, num_threads=1), strict=True))

    def __missing__(self, word: str) -> list[int]:
        first, *others = word.split("▁")
        ids = self.processor.encode(first) if first else [self.processor.piece_to_id("▁")]
        for part in others:
            ids += [self.first_byte + b for b in "▁".encode()]
            # No space stands before a part inside a word, so a line break takes it and both are cut.
            ids += self.processor.encode("\n" + part)[2:] if part else []
        return ids


def piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return [bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]


def joined(ids: np.ndarray | array, pieces: list[bytes]) -> str:
    """The text that ``ids`` encode, without the space before it."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def read_model(path: str | None = None) -> bytes:
    """A model file; by default MODEL_FILE in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def encoded(docs: DataFrame, model: bytes, text_col: str = "text") -> Column:
    """For each text of ``docs`` its piece ``ids``, the same as the model's processor gives, and ``exact``.

    The exception is the sign U+2581, which a model uses for spaces: it is encoded as bytes, so
    that decoding gives every text back; ``exact`` tells whether it did. Null and empty texts have no
    ids and count as exact.
    """
    processor = SentencePieceProcessor(model_proto=model)
    first_byte = processor.piece_to_id("<0x00>")
    counts = docs.select(text_col).mapInArrow(_word_counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = most_frequent(stored(counts, "words"), DICTIONARY_WORDS).select(F.concat(F.lit(" "), "word").alias("word"))
    table = encoded_words(frequent.repartition(DICTIONARY_PARTS, "word"), piece_table(docs.sparkSession, model), first_byte)
    rows = table.select(F.expr("substr(word, 2)").alias("word"), "ids").toArrow()
    dictionary = dict(zip(rows["word"].to_pylist(), rows["ids"].to_pylist(), strict=True))
    known = docs.sparkSession.sparkContext.broadcast(dictionary)

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = SentencePieceProcessor(model_proto=model)
        ids_of, pieces = WordIds(own, known.value), piece_bytes(own)
        for batch in batches:
            pa.default_memory_pool().release_unused()
            # One growing array of ids is handed to Arrow as it is, without a second copy.
            ids, ends, exact = array("i"), array("i", [0]), []
            for block in batched(batch, TEXTS_AT_ONCE):
                texts = [text.as_py() or "" for text in block]
                words = [words_of(text) for text in texts]
                ids_of.learn(set(chain.from_iterable(words)))
                for text, own_words in zip(texts, words, strict=True):
                    found = array("i", chain.from_iterable(map(ids_of.__getitem__, own_words)))
                    ids.extend(found)
                    ends.append(len(ids))
                    exact.append(joined(found, pieces) == text)
            lists = pa.ListArray.from_arrays(np.frombuffer(ends, dtype=np.int32), np.frombuffer(ids, dtype=np.int32))
            yield pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode(docs[text_col])


def decoded(ids: Column, model: bytes) -> Column:
    """The text of each array of ids; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_bytes(SentencePieceProcessor(model_proto=model))
        for batch in batches:
            yield pa.array([joined(x.values.to_numpy(), pieces) if x.is_valid else None for x in batch], pa.string())

    return decode(ids)


def run_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text back."""
    docs = read_table(spark, tables_dir, "documents")
    return encoded_documents(docs, read_model())


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, n_pieces, exact) for each document."""
    rows = docs.select("doc_id", encoded(docs, model).alias("e"))
    return rows.select("doc_id", "e.ids", F.size("e.ids").alias("n_pieces"), "e.exact")
