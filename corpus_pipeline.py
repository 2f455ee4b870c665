"""From raw documents to encoded training text, stage by stage.

Each stage takes (spark, docs, tables_dir), with ``docs`` the documents that the stage before it
kept, and returns the documents to go on with; the last one returns their piece ids. Benchmark
texts and labels come from the tables in ``tables_dir``. Null and empty texts are in no known
language and go with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.llm import decontamination, language, near_duplicates, pieces, toxicity
from parcelcast.llm.storage import stored
from parcelcast.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mostly in a language that the labelled documents have."""
    return language.in_known_language(docs, language.trained_tagger(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are probably not toxic."""
    return toxicity.without_toxic(docs, toxicity.trained_chain(docs, read_table(spark, tables_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark text."""
    return decontamination.decontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return pieces.encoded_documents(docs, pieces.read_model())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", distinct_texts),
    ("benchmark", not_in_benchmark),
    ("encoding", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
