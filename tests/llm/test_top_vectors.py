import random

from pyspark.sql import functions as F

from parcelcast.llm.top_vectors import nearest_by_inner_product

SCHEMA = "vec_id bigint, vector array<bigint>, rank string"


def brute_force(rows, k):
    vectors = {}
    for key, vector, _ in rows:
        if key is not None and vector and None not in vector:
            vectors[key] = min(vector, vectors.get(key, vector))
    found = set()
    for q in (key for key in vectors if key % 3 == 0):
        scored = sorted((-sum(map(int.__mul__, v, vectors[q])), key) for key, v in vectors.items()
                        if key != q and len(v) == len(vectors[q]))
        found |= {(q, i + 1, key, -score) for i, (score, key) in enumerate(scored[:k])}
    return found


def search(spark, rows, k):
    found = nearest_by_inner_product(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, k)
    return {tuple(r) for r in found.collect()}


def test_equals_every_product(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(i, [draw.randrange(-9, 10) for _ in range(5)], "x") for i in range(300)]
    rows += [(300 + i, [3, 0, -1, 2, 2], None) for i in range(60)]
    rows += [(400, None, "x"), (401, [], "x"), (402, [1, None], "x"), (None, [1, 2], "x"), (403, [0] * 5, "x"),
             (405, [0] * 5, "x"), (405, [0] * 5, "x"), (408, [1, 2], "x"), (409, [5, 5], "x"), (408, [2, 2], "x")]
    assert search(spark, rows, 7) == brute_force(rows, 7)
    monkeypatch.setattr("parcelcast.llm.top_vectors.SHARD_VECTORS", 50)
    monkeypatch.setattr("parcelcast.llm.top_vectors.BLOCK_QUERIES", 40)
    assert search(spark, rows, 7) == brute_force(rows, 7)


def test_no_vectors_and_no_queries(spark):
    assert search(spark, [], 3) == set()
    assert search(spark, [(1, [1], "x"), (2, [1], "x")], 3) == set()
