import random

from pyspark.sql import functions as F

from parcelcast.llm.toxicity import toxicity, trained_chain, without_toxic

DOCS = "doc_id bigint, text string, toxic string"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_rows(n):
    """Random words; a third of the texts also insult somebody, with made-up insults."""
    draw = random.Random(6)
    docs, labels = [], []
    for i in range(n):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(5, 60))]
        bad = i % 3 == 0
        words[2:2] = draw.sample(["blorp", "snarg", "grunk", "fleeb"], 2) if bad else []
        docs.append((i, " ".join(words), "x"))
        labels.append((i, i % 2, int(bad)))
    return docs, labels


def test_held_out_documents(spark):
    docs, labels = made_up_rows(400)
    labels += [labels[0], (None, 1, 1), (5000, 1, 1)]
    labels[7] = (7, None, None)
    table = spark.createDataFrame(docs, DOCS)
    chain = trained_chain(table, spark.createDataFrame(labels, LABELS).where("doc_id is null or doc_id < 250 or doc_id = 5000"))
    found = table.where("doc_id >= 250").select("doc_id", toxicity(F.col("text"), chain).alias("t")).collect()
    assert sum((r.t.toxic >= 0.5) == (r.doc_id % 3 == 0) for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None, None), (2, "", "x"), (3, "GRUNK! blorp, you snarg", "x"), (3, "fine " * 9999, "x")], DOCS)
    kept = without_toxic(odd, chain)
    assert kept.columns == odd.columns and [r.doc_id for r in kept.collect()] == [1, 2, 3]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a", "x")], DOCS)
    chain = trained_chain(docs, spark.createDataFrame([], LABELS))
    assert chain is None and without_toxic(docs, chain).count() == 1


def test_scores_do_not_depend_on_the_layout(spark):
    docs, labels = made_up_rows(300)
    labels += [(5, 1, 1), (6, None, 0)]
    table, known = spark.createDataFrame(docs + docs[:3], DOCS), spark.createDataFrame(labels, LABELS)
    found = [trained_chain(table.repartition(n), known.repartition(n)) for n in (1, 3, 17)]
    for chain in found[1:]:
        assert chain.words == found[0].words
        assert all((a == b).all() for a, b in zip(chain.weights, found[0].weights, strict=True))
