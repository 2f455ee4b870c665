"""The language of every word in texts that may switch between languages.

A linear-chain conditional random field scores each word by its features (the word itself, its
first and last letters, its letter triples) and each step from word to word by learned
transitions. Forward-backward gives the probability of each language at each word, and a text's
language is the one with the largest mean. Texts are labelled in stretches of STRETCH words.

Probabilities only say which of the learned languages is likeliest. Whether a text is in one of
them at all shows in its letter triples: ``fits`` compares how common they are in the words'
languages with how common they are in labelled texts.

Training texts are known to have one language each. Excerpts of them are cut into pieces and
strung together at random, so that the transitions learn from text that does switch.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType

from parcelcast.llm.text import plain_words, texts
from parcelcast.sources.tables import read_table

STRETCH = 128
WORDS_AT_ONCE = 100_000
#: The training sample: so many distinct texts of each language at most, and from each so many
#: excerpts of so many words.
TEXTS_EACH = 1_000
EXCERPTS, EXCERPT_WORDS = 3, 30
LEAST_SEEN = 3
#: Scripts without spaces give runs as long as a text. They are cut between characters, so that every
#: part counts, into words of so many bytes at most.
WORD_BYTES = 40
WORD_PART = re.compile(rb"(?s).{1,%d}(?![\x80-\xbf])" % WORD_BYTES)
DIGIT = re.compile(rb"[0-9]")
STEPS, RATE, DECAY = 60, 0.2, 1e-4
#: Logarithm of the share of a language's triples that a triple seen less than LEAST_SEEN times has.
RARE = -12.0
#: A text fits while its triples have, in the mean of logarithms, a share at most this far below that
#: of the rarest twentieth of labelled texts. Short texts vary more: SHORT is shared by their words.
MARGIN, SHORT = 1.5, 10.0
UNDETERMINED = "und"
LANGUAGE = "struct<lang:string,score:double,fits:boolean,runs:array<struct<lang:string,start:bigint,length:bigint>>>"


def bounded_words(text: bytes) -> list[bytes]:
    """The text's words, long ones as consecutive parts."""
    words = plain_words(text)
    if max(map(len, words), default=0) <= WORD_BYTES:
        return words
    return [part for word in words for part in WORD_PART.findall(word)]


def letter_triples(word: bytes) -> list[bytes]:
    """The word's runs of three bytes, its edges marked."""
    edged = b"<" + word + b">"
    return [edged[i : i + 3] for i in range(len(word))]


def word_features(word: bytes) -> list[bytes]:
    """The word, its affixes and letter triples, each with a mark of its kind."""
    return [b"=" + word, b"^" + word[:2], b"$" + word[-2:], b"^" + word[:4], b"$" + word[-4:], *letter_triples(word)]


def _triple_shares(words: Iterable[bytes]) -> dict[bytes, float]:
    """Logarithm, above RARE, of each triple's share of all triples in the words."""
    counts = Counter(t for w in words for t in letter_triples(w))
    total = counts.total()
    return {t: max(0.0, math.log(n / total) - RARE) for t, n in counts.items() if n >= LEAST_SEEN}


def _without_digits(words: list[bytes]) -> list[bytes]:
    return [w for w in words if not DIGIT.search(w)]


class LanguageTagger:
    """Feature weights and transitions of a trained field."""

    def __init__(self, languages: list[str], features: list[bytes]) -> None:
        self.languages = languages
        self.numbers = {f: i for i, f in enumerate(features)}
        self.weights = np.zeros((len(features) + 1, len(languages)))
        self.steps = np.zeros((len(languages), len(languages)))
        self.shares = np.zeros_like(self.weights)
        self.least_share = np.zeros(len(languages))

    def _rows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words' features in one array, and where each word's begin.

        The row after the last feature stands in each word's list and stays zero.
        """
        get, none = self.numbers.get, len(self.numbers)
        rows: list[int] = []
        starts = []
        for word in words:
            starts.append(len(rows))
            rows.append(none)
            rows += [n for n in map(get, word_features(word)) if n is not None]
        return np.array(rows, dtype=np.int64), np.array(starts, dtype=np.int64)

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities [time, sequence, language], and expected steps, by forward-backward."""
        push = np.exp(emissions - emissions.max(axis=2, keepdims=True))
        steps = np.exp(self.steps - self.steps.max())
        forward, backward = np.empty_like(push), np.ones_like(push)
        forward[0] = push[0] / push[0].sum(axis=1, keepdims=True)
        for t in range(1, len(push)):
            forward[t] = forward[t - 1] @ steps * push[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        expected = np.zeros_like(steps)
        for t in range(len(push) - 2, -1, -1):
            ahead = push[t + 1] * backward[t + 1]
            inside = (lengths > t + 1)[:, None]
            total = ((forward[t] @ steps) * ahead).sum(axis=1, keepdims=True)
            expected += steps * (np.where(inside, forward[t] / total, 0).T @ ahead)
            back = ahead @ steps.T
            backward[t] = np.where(inside, back / back.sum(axis=1, keepdims=True), 1)
        both = forward * backward
        return both / both.sum(axis=2, keepdims=True), expected

    def fit(self, sequences: list[list[tuple[bytes, int]]]) -> None:
        """Maximise the likelihood of labelled word sequences by gradient steps over all of them."""
        words = {w: i for i, w in enumerate(dict.fromkeys(w for s in sequences for w, _ in s))}
        rows, starts = self._rows(list(words))
        owner = np.repeat(np.arange(len(words)), np.diff(np.r_[starts, len(rows)]))
        lengths = np.array([len(s) for s in sequences])
        shape = (int(lengths.max()), len(sequences))
        which, label = np.zeros(shape, dtype=np.int64), np.full(shape, -1)
        for k, sequence in enumerate(sequences):
            which[: len(sequence), k] = [words[w] for w, _ in sequence]
            label[: len(sequence), k] = [y for _, y in sequence]
        real = label >= 0
        onehot = np.eye(len(self.languages))[label] * real[..., None]
        seen_steps = np.einsum("tni,tnj->ij", onehot[:-1], onehot[1:])
        count = real.sum()
        moments = [np.zeros_like(self.weights), np.zeros_like(self.weights), np.zeros_like(self.steps), np.zeros_like(self.steps)]
        for step in range(1, STEPS + 1):
            scores = np.add.reduceat(self.weights[rows], starts)
            found, expected = self.marginals(scores[which], lengths)
            excess = (found - onehot)[real]
            slope = np.zeros_like(self.weights)
            for k in range(len(self.languages)):
                by_word = np.bincount(which[real], excess[:, k], len(words))
                slope[:, k] = np.bincount(rows, by_word[owner], len(self.weights))
            slope[-1] = 0
            for k, (values, g) in enumerate(((self.weights, slope), (self.steps, expected - seen_steps))):
                g = g / count + DECAY * values / 10
                first, second = moments[2 * k], moments[2 * k + 1]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                values -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def learn_shares(self, language: int, labelled: list[list[bytes]]) -> None:
        """Learn a language's triples, and the least mean share that a text in it has.

        Either half of the labelled texts is measured by the triples of the other, as new texts are.
        """
        labelled = [words for words in map(_without_digits, labelled) if words]
        found = []
        for k in range(2):
            shares = _triple_shares(w for words in labelled[1 - k :: 2] for w in words)
            for words in labelled[k::2]:
                each = [sum(shares.get(t, 0.0) for t in ts) / len(ts) for ts in map(letter_triples, words)]
                found.append(sum(each) / len(each))
        if found:
            self.least_share[language] = np.quantile(found, 0.05) - MARGIN
        for triple, share in _triple_shares(w for words in labelled for w in words).items():
            if triple in self.numbers:
                self.shares[self.numbers[triple], language] = share

    def labels(self, docs: list[list[bytes]]) -> list[dict]:
        """What LANGUAGE says of each list of words."""
        numbers: dict[bytes, int] = {}
        flat = np.array([numbers.setdefault(w, len(numbers)) for words in docs for w in words], dtype=np.int64)
        if not len(flat):
            return [{"lang": UNDETERMINED, "score": 0.0, "fits": False, "runs": []} for _ in docs]
        rows, starts = self._rows(list(numbers))
        scores = np.add.reduceat(self.weights[rows], starts)
        triples = np.array([len(letter_triples(w)) for w in numbers])
        spare = np.add.reduceat(self.shares[rows], starts) / triples[:, None] - self.least_share
        spare[[DIGIT.search(w) is not None for w in numbers]] = 0
        sizes = np.array([len(words) for words in docs])
        ends = np.cumsum(sizes)
        at = np.arange(len(flat)) - np.repeat(ends - sizes, sizes)
        stretch = np.cumsum(at % STRETCH == 0) - 1
        lengths = np.bincount(stretch)
        emissions = np.zeros((int(lengths.max()), len(lengths), len(self.languages)))
        emissions[at % STRETCH, stretch] = scores[flat]
        found = self.marginals(emissions, lengths)[0][at % STRETCH, stretch]
        best = found.argmax(axis=1)
        owner = np.repeat(np.arange(len(docs)), sizes)
        fits = np.bincount(owner, spare[flat, best], len(docs)) >= -SHORT
        turns = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (at == 0))
        run_sizes = np.diff(np.r_[turns, len(flat)])
        result, run = [], 0
        for end, size, fit in zip(ends.tolist(), sizes.tolist(), fits.tolist(), strict=True):
            runs = []
            while run < len(turns) and turns[run] < end:
                runs.append({"lang": self.languages[best[turns[run]]], "start": int(turns[run]) - end + size, "length": int(run_sizes[run])})
                run += 1
            mean = found[end - size : end].mean(axis=0) if size else np.zeros(len(self.languages))
            top = int(mean.argmax())
            result.append({"lang": self.languages[top] if size else UNDETERMINED, "score": min(1.0, float(mean[top])),
                           "fits": fit and size > 0, "runs": runs})
        return result


@F.arrow_udf(ArrayType(BinaryType()))
def _excerpts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Up to EXCERPTS runs of words, evenly spread over each text."""
    for batch in batches:
        found = []
        for text in texts(batch):
            words = bounded_words(text)
            starts = {len(words) * k // EXCERPTS for k in range(EXCERPTS)} if len(words) > EXCERPTS * EXCERPT_WORDS else {0}
            found.append([b" ".join(words[s : s + EXCERPT_WORDS]) for s in sorted(starts)])
        yield pa.array(found, pa.list_(pa.binary()))


def _training_texts(known: DataFrame, texts_each: int) -> list[Row]:
    """(lang, key, parts) of the ``texts_each`` distinct texts with the smallest hashes in each language.

    Copies of a text count once. Hashes are evenly spread, so the number of a language's texts says
    below which hash enough of them lie, with room for the error of that number.
    """
    known = known.select("lang", "text", F.xxhash64("text").alias("key")).where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    highest = F.lit(2.0**64 * (1.5 * texts_each + 50)) / F.col("texts") - F.lit(2.0**63)
    low = known.join(F.broadcast(sizes), "lang").where(F.col("key") <= highest)
    low = low.select("lang", "key", _excerpts("text").alias("parts")).dropDuplicates(["lang", "key"])
    rows = sorted(low.collect(), key=lambda r: (r.lang, r.key))
    return [r for _, each in groupby(rows, key=lambda r: r.lang) for r in islice(each, texts_each)]


def trained_tagger(known: DataFrame, texts_each: int = TEXTS_EACH) -> LanguageTagger | None:
    """A tagger learned from rows of (text, lang), up to ``texts_each`` distinct texts of each language.

    Rows without text or language are left out; without any other row there is no tagger.
    """
    rows = _training_texts(known, texts_each)
    languages = sorted({r.lang for r in rows})
    draw = np.random.default_rng(7)
    pieces = []
    for row in rows:
        for part in row.parts:
            words = bytes(part).split()
            cut = int(draw.integers(4, EXCERPT_WORDS))
            pieces += [[(w, languages.index(row.lang)) for w in piece] for piece in (words[:cut], words[cut:]) if piece]
    if not pieces:
        return None
    strung = [pair for k in draw.permutation(len(pieces)) for pair in pieces[k]]
    counts = Counter(f for w, _ in strung for f in word_features(w))
    tagger = LanguageTagger(languages, [f for f, n in counts.items() if n >= LEAST_SEEN])
    tagger.fit([strung[i : i + STRETCH] for i in range(0, len(strung), STRETCH)])
    for k, lang in enumerate(languages):
        tagger.learn_shares(k, [b" ".join(r.parts).split() for r in rows if r.lang == lang])
    return tagger


def language(text: Column, tagger: LanguageTagger | None) -> Column:
    """The language of each text and of its words: a column of type LANGUAGE.

    ``score`` is the mean probability of the text's language over its words, ``fits`` says whether
    its words look like those of labelled texts, and ``runs`` are the stretches of words with one
    likeliest language. Null texts and texts without a letter are ``und`` with score 0 and no runs
    and do not fit, as is everything if there is no tagger.
    """
    run = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("fits", pa.bool_()), ("runs", pa.list_(run))])

    @F.arrow_udf(LANGUAGE)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, docs, size = [], [], 0
            for text in texts(batch):
                docs.append(bounded_words(text) if tagger else [])
                size += len(docs[-1])
                if size >= WORDS_AT_ONCE:
                    found.append(pa.array(tagger.labels(docs), kind))
                    docs, size = [], 0
            found.append(pa.array((tagger or LanguageTagger([], [])).labels(docs), kind))
            yield pa.concat_arrays(found)

    return tag(F.when(text.rlike(r"\p{L}"), text))


def in_known_language(docs: DataFrame, tagger: LanguageTagger | None, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` in learned languages, of which one has at least ``least``; columns stay as they are."""
    found = language(docs["text"], tagger)
    return docs.where((found["lang"] != UNDETERMINED) & found["fits"] & (found["score"] >= least))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    tagger = trained_tagger(docs.where(~_held_out(docs["doc_id"]) & docs["doc_id"].isNotNull()))
    found = docs.select("doc_id", _held_out(docs["doc_id"]).alias("held_out"), language(docs["text"], tagger).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"),
                        F.size("l.runs").alias("n_runs"))
