"""How many word pieces each text has, without building the pieces.

A word is cut greedily: the longest vocabulary entry that fits comes first, and so on. The trie of
the vocabulary gets failure links. Where a path cannot go on, its link leads to the node of what
remains after the greedy pieces of the path so far, and the node already knows how many pieces
those are. So every byte of a word is looked at once.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator
from pathlib import Path
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parcelcast.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Stands after a word's last byte; entries that end with it fit only there.
END = 256
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORDS_KEPT = 500_000


def entry_symbols(entry: str) -> tuple[int, ...]:
    """Bytes of an entry in the byte alphabet of such vocabularies, with END for its word end.

    Printable Latin-1 signs stand for their own byte, the other bytes in order for U+0100 and up.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    ends = entry.endswith("</w>")
    body = entry[:-4] if ends else entry
    return tuple(ord(c) if ord(c) < 256 else rest[ord(c) - 256] for c in body) + (END,) * ends


class PieceCounter(dict):
    """Word -> number of pieces; words are counted when first asked for."""

    def __init__(self, entries: list[tuple[int, ...]]) -> None:
        """``entries`` are sequences of bytes, maybe with END after them."""
        super().__init__()
        self.next: dict[tuple[int, int], int] = {}
        self.link, self.popped = [-1], [0]
        whole = set()
        for entry in entries:
            node = 0
            for symbol in entry:
                if (node, symbol) not in self.next:
                    self.next[node, symbol] = len(self.link)
                    self.link.append(-1)
                    self.popped.append(0)
                node = self.next[node, symbol]
            whole.add(node)
        children: dict[int, list[tuple[int, int]]] = {}
        for (node, symbol), child in self.next.items():
            children.setdefault(node, []).append((symbol, child))
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in children.get(node, []):
                queue.append(child)
                if child in whole:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                at, popped = self.link[node], self.popped[node]
                while at >= 0 and (at, symbol) not in self.next:
                    popped, at = popped + self.popped[at], self.link[at]
                if at >= 0:
                    self.link[child], self.popped[child] = self.next[at, symbol], popped

    def count(self, word: bytes) -> int:
        """Greedy pieces of ``word``; 1, the unknown piece, if they don't cover it."""
        node = pieces = 0
        for symbol in (*word, END):
            while node >= 0 and (node, symbol) not in self.next:
                pieces, node = pieces + self.popped[node], self.link[node]
            if node < 0:
                return 1
            node = self.next[node, symbol]
        while node > 0:
            pieces, node = pieces + self.popped[node], self.link[node]
        return 1 if node < 0 else pieces

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = self.count(word.encode())
        return found


def read_vocabulary(path: str | None = None) -> list[tuple[int, ...]]:
    """Entries of a vocabulary file; by default VOCABULARY_FILE in the folder TOKENIZER_DIR names."""
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return [entry_symbols(e) for e in json.loads(file.read_text())["model"]["vocab"] if not e.startswith("<|")]


def piece_count(text: Column, entries: list[tuple[int, ...]]) -> Column:
    """The number of greedy pieces of each text, 0 for null and empty ones.

    Texts are normalised and lower-cased; words are letter runs, single digits and runs of other signs.
    """
    counter = PieceCounter(entries)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sum(map(counter.__getitem__, WORD.findall(normalize("NFC", text.as_py() or "").lower())))
                            for text in batch], pa.int64())

    return count(text)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of word pieces of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", piece_count(docs["text"], read_vocabulary()).alias("n_tokens"))
