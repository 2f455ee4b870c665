"""Toxicity of documents by a chain of linear classifiers.

Each category is predicted by a logistic regression over telling words of a text and the
probabilities of the categories before it. While training, those probabilities come from models
that have not seen the row, so a later model learns how far to trust them.

Spark counts in how many labelled documents each word stands and picks the words whose presence
depends most on a category. What is left of a training row is which of these few words it has,
so that the fits themselves are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType

from parcelcast.llm.storage import stored
from parcelcast.llm.text import plain_words, texts
from parcelcast.sources.tables import read_table

#: Labelled rows taken for training: those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
TELLING_WORDS = 256
FOLDS = 3
RIDGE = 0.3
NEWTON_STEPS = 12
ROWS_AT_ONCE = 1000
#: The columns of the label table in the order of the chain.
CATEGORIES = ("quality", "toxic")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Weights, the last for a constant 1, of a ridge-penalised logistic regression over ``rows``.

    Rows are read in blocks, so that no second copy of the features is needed.
    """
    size = features.shape[1] + 1
    penalty = np.full(size, RIDGE)
    penalty[-1] = 0.01
    weights = np.zeros(size)
    for _ in range(NEWTON_STEPS):
        slope, curve = penalty * weights, np.diag(penalty)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            block = rows[start : start + ROWS_AT_ONCE]
            x = np.column_stack([features[block], np.ones(len(block))])
            p = _sigmoid(x @ weights)
            slope += x.T @ (p - labels[block])
            curve += (x * (p * (1 - p))[:, None]).T @ x
        weights -= np.linalg.solve(curve, slope)
    return weights


@dataclass
class ClassifierChain:
    """Telling words by number, and one weight vector per category."""

    words: dict[bytes, int]
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, words: list[bytes], has: np.ndarray, labels: np.ndarray) -> ClassifierChain:
        """Learn from rows of 0/1 word columns ``has`` and one label column per category (NaN: unknown)."""
        features = np.zeros((len(has), len(words) + labels.shape[1]), dtype=np.float32)
        features[:, : len(words)] = has
        fold, weights = np.arange(len(has)) % FOLDS, []
        for k, target in enumerate(labels.T, len(words)):
            known = ~np.isnan(target)
            weights.append(fit_logistic(features[:, :k], target, np.flatnonzero(known)))
            for part in range(FOLDS):
                rest = fit_logistic(features[:, :k], target, np.flatnonzero(known & (fold != part)))
                unseen = np.flatnonzero(fold == part)
                features[unseen, k] = _sigmoid(features[unseen, :k] @ rest[:-1] + rest[-1])
        return cls({w: i for i, w in enumerate(words)}, weights)

    def predict(self, text: bytes) -> list[float]:
        """The probability of each category."""
        at = [self.words[w] for w in self.words.keys() & set(plain_words(text))]
        found: list[float] = []
        for weights in self.weights:
            earlier = weights[len(self.words) : -1]
            found.append(float(_sigmoid(weights[at].sum() + earlier @ np.array(found) + weights[-1])))
        return found


@F.arrow_udf(ArrayType(BinaryType()))
def distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([list(set(plain_words(text))) for text in texts(batch)], pa.list_(pa.binary()))


def trained_chain(
    labelled: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, training_rows: int = TRAINING_ROWS
) -> ClassifierChain | None:
    """A chain learned from up to ``training_rows`` labelled rows; None if there are none.

    ``labelled`` has (doc_id, text), ``labels`` doc_id and a 0/1 column per category. Null labels
    leave a row out of that category only; of rows that repeat an id in ``labels`` the largest labels count,
    and repeated documents count once. The chain is the same however the tables are partitioned.
    """
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rows = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Rows are known and ordered by their content, so the folds don't depend on how the tables are laid out.
    rows = rows.select(F.xxhash64("doc_id", "text").alias("row"), "text", *categories).dropDuplicates(["row"])
    rows = stored(rows.select("row", distinct_words("text").alias("words"), *categories), "labelled")
    total = rows.agg(F.count("*"), *[F.sum(F.col(c).cast("double")) for c in categories]).first()
    if not total[0]:
        return None
    standing = rows.select("row", F.explode("words").alias("word"), *categories)
    counts = standing.groupBy("word").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
    telling: set[bytes] = set()
    for category, positive in zip(categories, total[1:], strict=True):
        expected = F.col("n") * float((positive or 0) / total[0])
        surprise = F.pow(F.coalesce(category, F.lit(0)) - expected, 2) / (expected + 1)
        top = counts.orderBy(F.desc(surprise), "word").limit(TELLING_WORDS).select("word")
        telling |= {bytes(r.word) for r in top.collect()}
    words = sorted(telling)
    numbered = labelled.sparkSession.createDataFrame([(bytearray(w), i) for i, w in enumerate(words)] or [(bytearray(), 0)],
                                                     "word binary, at int")
    targets = rows.select("row", *[F.col(c).cast("double") for c in categories]).toArrow().sort_by("row")
    pairs = standing.join(F.broadcast(numbered), "word").select("row", "at").toArrow()
    has = np.zeros((len(targets), len(words)), dtype=bool)
    has[np.searchsorted(targets["row"].to_numpy(), pairs["row"].to_numpy()), pairs["at"].to_numpy()] = True
    known = np.column_stack([targets[c].to_numpy() for c in categories])
    return ClassifierChain.fit(words, has, known)


def toxicity(text: Column, chain: ClassifierChain | None, categories: tuple[str, ...] = CATEGORIES) -> Column:
    """A struct with the probability of each category.

    Null and empty texts are scored as texts without words. Without a chain all are 0.
    """
    kind = pa.struct([(c, pa.float64()) for c in categories])

    @F.arrow_udf("struct<" + ",".join(f"`{c}`:double" for c in categories) + ">")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [chain.predict(text) if chain else [0.0] * len(categories) for text in texts(batch)]
            yield pa.array([dict(zip(categories, row, strict=True)) for row in found], kind)

    return predict(text)


def without_toxic(docs: DataFrame, chain: ClassifierChain | None, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose probability of being toxic is below ``most``; columns stay as they are."""
    return docs.where(toxicity(docs["text"], chain)["toxic"] < most)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    chain = trained_chain(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity(docs["text"], chain).alias("t"))
    return scored.select("doc_id", F.col("t.toxic").alias("score"), (F.col("t.toxic") >= 0.5).alias("toxic"),
                         F.col("t.quality").alias("quality_score"))
