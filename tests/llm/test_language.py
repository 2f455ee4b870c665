import random

from pyspark.sql import functions as F

from parcelcast.llm.language import bounded_words, in_known_language, language, trained_tagger

DOCS = "doc_id bigint, text string, lang string"
#: Made-up languages with syllables of their own.
SYLLABLES = {"aa": "ka lo mi nu ra".split(), "bb": "esch ung ver ich zel".split(), "cc": "été oi eau ç ont".split()}


def say(draw, lang, n):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(n))


def test_languages_of_texts_and_words(spark):
    draw = random.Random(8)
    rows = [(i, say(draw, "abc"[i % 3] * 2, draw.randrange(5, 80)), "abc"[i % 3] * 2) for i in range(240)]
    known = spark.createDataFrame([*rows[:180], (500, None, "aa"), (501, "x", None), (502, "", "bb")], DOCS)
    tagger = trained_tagger(known)
    tested = spark.createDataFrame(rows[180:], DOCS)
    found = tested.select("lang", language(tested["text"], tagger).alias("l")).collect()
    assert sum(r.lang == r.l.lang for r in found) >= 0.98 * len(found)

    switched = say(draw, "aa", 90) + " " + say(draw, "bb", 200)
    odd = spark.createDataFrame([(1, switched, "x"), (2, None, "x"), (3, "", None), (4, "12 34 !", "x")], DOCS)
    mixed, *others = [r[0] for r in odd.select(language(odd["text"], tagger)).collect()]
    assert mixed.lang == "bb" and 0.5 < mixed.score < 0.9
    labels = [run.lang for run in mixed.runs for _ in range(run.length)]
    expected = ["aa"] * 90 + ["bb"] * 200
    assert len(labels) == 290 and sum(a == b for a, b in zip(labels, expected)) > 280
    assert all((o.lang, o.score, o.runs) == ("und", 0.0, []) for o in others)
    kept = in_known_language(odd, tagger)
    assert kept.columns == odd.columns and [r.doc_id for r in kept.collect()] == [1]


def test_texts_in_a_language_left_out_of_training_go(spark):
    draw = random.Random(5)
    rows = [(i, say(draw, "abc"[i % 3] * 2, draw.randrange(5, 80)), "abc"[i % 3] * 2) for i in range(600)]
    tagger = trained_tagger(spark.createDataFrame(rows[:300], DOCS).where("lang <> 'cc'"))
    kept = in_known_language(spark.createDataFrame(rows[300:], DOCS), tagger).collect()
    assert [r.doc_id for r in kept] == [i for i, _, lang in rows[300:] if lang != "cc"]


def test_copies_and_rare_languages_in_the_training_sample(spark):
    draw = random.Random(4)
    rows = [(i, say(draw, lang, 60), lang) for i, lang in enumerate(["aa"] * 150 + ["bb"] * 150 + ["cc"] * 6)]
    known = spark.createDataFrame(rows, DOCS)
    first = known.where("lang = 'aa'").orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(300)).select("doc_id", "text", "lang")
    tagger = trained_tagger(known.union(copies), 40)
    assert tagger.languages == ["aa", "bb", "cc"]
    tested = spark.createDataFrame([(i, say(draw, lang, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 10)], DOCS)
    assert tested.where(language(tested["text"], tagger)["lang"] != tested["lang"]).count() == 0


def test_every_part_of_text_without_spaces_counts(spark):
    draw = random.Random(6)
    letters = {"xx": "山川水火木金土日月人", "yy": "あいうえおかきくけこ"}
    rows = [(i, "本" * 15 + "".join(draw.choices(letters[lang], k=200)) + "本本", lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    tagger = trained_tagger(spark.createDataFrame(rows[:80], DOCS))
    tested = spark.createDataFrame(rows[80:], DOCS)
    assert tested.where(language(tested["text"], tagger)["lang"] != tested["lang"]).count() == 0
    for text in ("é" * 50 + " a " + "b" * 90, rows[0][1], "", "a b"):
        words = bounded_words(text.encode())
        assert b"".join(words).decode() == text.replace(" ", "")
        assert all(0 < len(w.decode().encode()) <= 40 for w in words)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a", None)], DOCS)
    assert trained_tagger(docs) is None
    assert docs.select(language(docs["text"], None)).first()[0].lang == "und"
