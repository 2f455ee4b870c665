import random

from parcelcast.llm.decontamination import decontaminated, verbatim_matches
from parcelcast.llm.text import plain_words

ITEMS = "item_id string, text string"
DOCS = "doc_id bigint, text string, item_id string"


def brute_force(text, items, window):
    words = plain_words((text or "").encode())
    hit, names, longest = set(), set(), 0
    for name, other in items:
        own = plain_words((other or "").encode()) if name is not None else []
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
                    far = size
                    while own[i : i + far + 1] == words[j : j + far + 1] and max(i, 0) + far < len(own) and j + far < len(words):
                        far += 1
                    longest = max(longest, far)
    return len(words), longest, sorted(names), hit


def made_up_rows(seed):
    """Texts over few words, so that windows overlap and repeat, and odd rows."""
    draw = random.Random(seed)
    say = lambda n: " ".join(draw.choice("ab cd É e9 x".split()) for _ in range(n))
    items = [(str(k), say(draw.randrange(1, 12))) for k in range(3, 9)]
    items += [("5", "ab ab ab ab ab"), (None, "ab cd"), ("null", None), ("empty", " .,")]
    docs = [(k, say(draw.randrange(0, 60)), "x") for k in range(30)]
    docs += [(30, None, None), (31, "AB-ab ab, ab ab; ab", "x"), (32, items[0][1], "x"), (32, items[0][1], "x")]
    return docs, items


def test_matches_equal_those_of_every_comparison(spark, monkeypatch):
    for block_chars, shard in ((10**6, 10**6), (40, 200)):
        monkeypatch.setattr("parcelcast.llm.decontamination.BLOCK_CHARS", block_chars)
        monkeypatch.setattr("parcelcast.llm.decontamination.SHARD_BYTES", shard)
        docs, items = made_up_rows(block_chars)
        table = spark.createDataFrame(docs, DOCS)
        found = verbatim_matches(table["text"], spark.createDataFrame(items, ITEMS), window=4)
        for row in table.select("text", found.alias("m")).collect():
            hit = {k for s in row.m.spans for k in range(s.start, s.start + s.length)}
            assert (row.m.n_words, row.m.longest, row.m["items"], hit) == brute_force(row.text, items, 4)


def test_affected_documents_go(spark):
    docs = [(1, "we say one two three four five today", None), (2, "one two three", "x"), (3, None, "x")]
    items = spark.createDataFrame([("q", "One, two; three four FIVE")], ITEMS)
    kept = decontaminated(spark.createDataFrame(docs, DOCS), items)
    assert kept.columns == ["doc_id", "text", "item_id"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None)], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert decontaminated(docs, none).count() == 1
    assert decontaminated(docs.limit(0), none).count() == 0
