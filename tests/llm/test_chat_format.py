import hashlib
import random

from pyspark.sql import functions as F

from parcelcast.llm.chat_format import conversation_digests, training_windows, turns_of

SCHEMA = "conv_id bigint, turn bigint, role string, text string, tokens string"
#: Made-up contents, with the template's control strings and near misses of them.
CONTENTS = ["<|im_end|>", "<|im_start|>assistant\nok", "<\\|nl|>", "<\\\\|", "a<", "|b", "", None, "é 你好 \n\n", "plain words, here!"]


def made_up_rows():
    draw = random.Random(5)
    rows = []
    for conv in range(25):
        for turn in range(draw.randrange(1, 30)):
            role = "system" if not turn and conv % 2 else draw.choice(["user", "assistant", "assistant", None, "to\nol<|"])
            rows.append((conv, turn, role, " ".join(str(draw.choice(CONTENTS)) for _ in range(draw.randrange(6))), "x"))
    rows += [(50, 0, "assistant", "word " * 500, "x"), (50, 1, "assistant", None, None), (50, 1, "assistant", None, None)]
    return rows + [(None, None, "user", "a", "x"), (60, None, "assistant", "b", "x")]


def expected(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        learned = "".join(text for _, role, text in own if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        found[conv] = (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)), len(learned), sha(learned))
    return found


def test_everything_is_read_back_once(spark, monkeypatch):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA)
    for budget, history, at_once in ((60, 20, 1000), (40, 40, 3), (10**6, 0, 7)):
        monkeypatch.setattr("parcelcast.llm.chat_format.TURNS_AT_ONCE", at_once)
        found = conversation_digests(training_windows(table, budget, history)).collect()
        assert {r.conv_id: tuple(r)[1:5] for r in found} == expected(rows)


def test_windows_fit_and_repeat_system_turn_and_history(spark):
    rows = [(1, 0, "system", "be kind", "x")]
    rows += [(1, k, "assistant" if k % 2 == 0 else "user", f"turn {k} a b c", "x") for k in range(1, 40)]
    windows = training_windows(spark.createDataFrame(rows, SCHEMA), budget=50, history=20)
    windows = windows.withColumn("turns", turns_of(F.col("text"))).orderBy("window").collect()
    assert len(windows) > 5
    said = ["be kind", *(f"turn {k} a b c" for k in range(1, 40))]
    place = 0
    for w in windows:
        contents = [t.text for t in w.turns]
        assert w.tokens <= 50 and contents[0] == "be kind"
        own = contents[w.repeated :]
        assert own == said[place : place + len(own)]
        if place:
            earlier = contents[1 : w.repeated]
            assert len(earlier) == min(2, place - 1) and earlier == said[place - len(earlier) : place]
        place += len(own)
        assert [w.text[s.start : s.start + s.length] for s in w.learn] == [t.text for t in w.turns[w.repeated :] if t.role == "assistant"]
    assert place == 40


def test_long_turn_leaves_no_room_for_history(spark):
    rows = [(1, k, "user", "a " * size, "x") for k, size in enumerate([10, 10, 40, 10, 200, 10])]
    windows = training_windows(spark.createDataFrame(rows, SCHEMA), budget=50, history=20).collect()
    assert sum(w.tokens > 50 for w in windows) == 1 and max(w.tokens for w in windows) == 204


def test_no_conversations(spark):
    assert conversation_digests(training_windows(spark.createDataFrame([], SCHEMA))).count() == 0
