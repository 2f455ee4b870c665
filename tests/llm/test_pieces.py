import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelcast.llm import pieces

ODD = ["", None, " ", "   ", "a", " a  b ", "\n\t x", "é 你好 🙂", "_▁_ ▁", "▁", "x" * 500, "naïve  café ok", "tail  "]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def texts():
    draw = random.Random(2)
    made = ["".join(draw.choice("abcdehinorst  éß你.,\n") for _ in range(draw.randrange(80))) for _ in range(150)]
    return [(i, text, "x") for i, text in enumerate([*ODD, *made, made[0]])]


@pytest.mark.parametrize("dictionary", [1, 10**5])
def test_ids_equal_the_processors_and_decode_exactly(spark, model, monkeypatch, dictionary):
    monkeypatch.setattr(pieces, "DICTIONARY_WORDS", dictionary)
    docs = spark.createDataFrame(texts(), "doc_id bigint, text string, ids string")
    rows = docs.select("text", pieces.encoded(docs, model)["ids"].alias("found"))
    rows = rows.withColumn("again", pieces.decoded(F.col("found"), model)).collect()
    processor = SentencePieceProcessor(model_proto=model)
    for row in rows:
        assert row.again == (row.text or "")
        if "▁" not in (row.text or ""):
            assert row.found == processor.encode(row.text or ""), repr(row.text)


def test_no_documents(spark, model):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pieces.encoded_documents(docs, model).count() == 0
