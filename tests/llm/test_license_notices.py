import random

from parcelcast.llm.license_notices import PHRASES, Wordings, license_report
from parcelcast.llm.text import plain_words


def test_phrases_are_found_at_every_place():
    draw = random.Random(1)
    wordings = Wordings({"a b": "x", "b a b": "y", "a a a": "z"}, [("n", "a b b a c a b")])
    for _ in range(300):
        text = " ".join(draw.choice("aabbcd") for _ in range(draw.randrange(25))).encode()
        words = plain_words(text)
        expected = {(label, i) for phrase, label in (("a b", "x"), ("b a b", "y"), ("a a a", "z"))
                    for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.encode().split()}
        found = [(p["label"], p["start"]) for p in wordings.found_in(text)["phrases"]]
        assert set(found) == expected and len(found) == len(expected)


def test_report(spark):
    rows = [(1, "Hi. Released under the MIT License.", "x"), (2, None, "x"), (3, "", None), (4, "CC-BY, cc by", "x"),
            (5, "under the sea", "x"), (5, "under the sea", "x")]
    found = license_report(spark.createDataFrame(rows, "doc_id bigint, text string, labels string")).collect()
    assert sorted((r.doc_id, r.n_base, r.first_word, r.last_word, r.labels) for r in found if r.doc_id in (1, 4, 5)) == [
        (1, 0, None, None, "mit"), (4, 2, 0, 2, PHRASES["cc by"]), (5, 0, None, None, ""), (5, 0, None, None, "")]
    assert all(r.n_words == 0 and r.score == 0 for r in found if r.doc_id in (2, 3))
