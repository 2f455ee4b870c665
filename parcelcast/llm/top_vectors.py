"""Exact search for the vectors with the largest inner products.

The threshold algorithm keeps, for each dimension, the vectors in the order of that component. A
query walks all its lists at once, from the end that raises its score, and scores every vector
it meets in full. What the components at the current depth would add up to bounds all vectors not
yet met; the walk stops once that is below the k-th best score.

Vectors are dealt by a hash of their id into shards of about SHARD_VECTORS, and queries into
blocks of about BLOCK_QUERIES. One task holds one shard's lists and one block of queries, whatever
the size of either table; the best of each shard are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from parcelcast.sources.tables import read_table

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
FIRST_DEPTH = 16
FOUND = "query_id bigint, vec_id bigint, score bigint"


class SortedLists:
    """One shard: its vectors as rows of integers, and their order in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, equal scores by smaller id; never the query's own id."""
        dims, size = np.flatnonzero(query), len(self.ids)
        weights, rising = query[dims], query[dims] > 0
        met = self.ids == query_id
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        depth, width = 0, FIRST_DEPTH
        while depth < size:
            step = np.arange(depth, min(depth + width, size))
            places = np.where(rising, size - 1 - step[:, None], step[:, None])
            new = np.unique(self.order[places, dims]) if len(dims) else np.arange(size)
            new = new[~met[new]]
            met[new] = True
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            kept = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[kept], scores[kept]
            depth, width = depth + width, width * 2
            bound = int(self.values[places[-1], dims] @ weights) if len(dims) else 0
            if not len(dims) or len(rows) == k and bound < scores[-1]:
                break
        return self.ids[rows], scores


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors for each query, ranked from 1.

    ``vectors`` has (vec_id bigint, vector array<bigint>); ``is_query`` marks the queries. Equal
    scores go to the smaller id. Vectors of another length than the query's are no candidates. Rows
    without id, without vector, or with a null component take no part, nor do empty vectors. If an
    id has several vectors, the smallest counts. Scores must fit 64 bits. A query with fewer than
    k candidates gets all of them.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = vectors.withColumn("length", F.size("vector"))
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(1, math.ceil(total / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked / BLOCK_QUERIES))
    own = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    lists = vectors.withColumn("shard", F.pmod(own, F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    queries = vectors.where(is_query).withColumn("block", F.pmod(own, F.lit(blocks)).cast("int"))
    queries = queries.withColumn("shard", every(shards))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(shard) and len(block):
            lists = SortedLists(shard["vec_id"].to_numpy(), _matrix(shard))
            for query_id, query in zip(block["vec_id"].to_pylist(), _matrix(block), strict=True):
                ids, scores = lists.best(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    cell = ["length", "shard", "block"]
    found = lists.groupBy(cell).cogroup(queries.groupBy(cell)).applyInArrow(search, FOUND)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best inner products of each hundredth embedding with all others, in steps of 1/1024."""
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(finite).select("vec_id", steps.alias("vector"))
    return nearest_by_inner_product(vectors, F.col("vec_id") % 100 == 0)
