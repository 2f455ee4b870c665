"""Conversations as training texts of bounded length, with the characters to learn from.

A conversation is cut where turns end. Prefix sums of the turns' tokens decide where: turns inside
one stretch of ``room`` tokens stay together, and a turn that crosses into the next stretch stands
alone. So every window fits, unless one turn is longer than that by itself; turns are never cut.
Each window begins with the conversation's system turn and with as many whole earlier turns as
fit into ``history`` tokens and into what the budget leaves. Only turns in their own window are learned from, repeated ones never.

In the text a turn reads ``<|im_start|>role``, line break, content, ``<|im_end|>``, line break. Where
a content or role has ``<|`` itself, a backslash is put between, one more if there are some already;
a line break in a role becomes ``<|nl|>``. `turns_of` undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUDGET = 2048
HISTORY = 512
TURN_MARKS = 4
#: Turn numbers that are summed up together before the prefix sums of a conversation.
TURNS_AT_ONCE = 1000


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def token_count(text: Column) -> Column:
    """Words and single signs in ``text``, and the marks of a turn."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")).cast("bigint") + TURN_MARKS


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with the tokens before them, and the conversation's system turn if it opens with one.

    The sums go by groups of neighbouring turns first, so a very long conversation is spread over tasks.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                         token_count(text).alias("tokens"), F.floor(F.col("turn") / TURNS_AT_ONCE).alias("part"))
    parts = turns.groupBy("conv_id", "part").agg(
        F.sum("tokens").alias("sum"), F.min(F.struct("turn", "role", "text", "tokens")).alias("opening"))
    by_part = Window.partitionBy("conv_id").orderBy("part")
    parts = parts.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"), (F.sum("sum").over(by_part) - F.col("sum")).alias("base"),
        F.first("opening").over(by_part).alias("opening"))
    turns = turns.join(parts, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("part").eqNullSafe(F.col("p")))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("base") + F.sum("tokens").over(inside) - F.col("tokens")
    system = F.when(F.col("opening.role") == "system", F.col("opening"))
    return turns.select("conv_id", "role", "text", "tokens", before.alias("before"), system.alias("system"))


def training_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, text, repeated, learn, tokens) for ``turns`` (conv_id, turn, role, text).

    ``window`` numbers rise along the conversation, with gaps. ``repeated`` counts the leading turns
    that other windows own; ``learn`` lists start and length, in characters of ``text``, of the
    assistant contents to learn from. Null texts and roles are empty ones; equal turn numbers go by
    role, then text; rows without conv_id form one conversation. Other columns are not read.
    """
    spare = F.coalesce("system.tokens", F.lit(0))
    placed = _placed(turns).withColumn("room", F.greatest(budget - history - spare, F.lit(1)))
    placed = placed.withColumn("keep", F.least(F.lit(history), "room"))
    end = F.col("before") + F.col("tokens")
    stretch = F.floor(F.col("before") / F.col("room"))
    placed = placed.withColumn("window", 2 * stretch + (end > (stretch + 1) * F.col("room")).cast("bigint"))
    turn = F.struct("before", "role", "text", "tokens")
    own = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("own"), F.max(end).alias("end"),
        F.any_value("system").alias("system"), F.any_value("room").alias("room"), F.any_value("keep").alias("keep"))

    # The turns near a window's end go to the windows that may begin within reach of them.
    first = F.greatest(F.col("window") + 1, 2 * F.floor(F.col("end") / F.col("room")))
    last = 2 * F.floor((F.col("end") + F.col("keep")) / F.col("room")) + 1
    near = F.filter("own", lambda t: t["before"] >= F.col("end") - F.col("keep"))
    passed = own.where((F.size(near) > 0) & (last >= first)).select(
        "conv_id", F.explode(F.sequence(first, last)).alias("window"), near.alias("earlier"))
    nothing = F.lit(None)
    both = own.withColumn("earlier", nothing.cast(passed.schema["earlier"].dataType)).unionByName(passed, allowMissingColumns=True)
    both = both.groupBy("conv_id", "window").agg(
        F.flatten(F.collect_list("earlier")).alias("earlier"), F.max("own").alias("own"),
        F.max("system").alias("system"), F.max("keep").alias("keep")).where("own is not null")

    start, last = F.col("own")[0]["before"], F.element_at("own", -1)
    left = F.greatest(budget - F.coalesce("system.tokens", F.lit(0)) - (last["before"] + last["tokens"] - start), F.lit(0))
    earlier = F.array_sort(F.filter("earlier", lambda t: (t["before"] >= start - F.least("keep", left))
                                    & (F.col("system").isNull() | (t["before"] > 0))))
    opening = F.when(F.col("system").isNotNull() & (start > 0), F.array(F.struct(
        F.lit(0).cast("bigint").alias("before"), "system.role", "system.text", "system.tokens"))).otherwise(F.array())
    both = both.select("conv_id", "window", F.concat(opening, earlier).alias("again"), "own")
    written = F.transform(F.concat("again", "own"), lambda t: F.struct(
        F.concat(F.lit("<|im_start|>"), F.replace(escaped(t["role"]), F.lit("\n"), F.lit("<|nl|>")), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("content"), (t["role"] == "assistant").alias("answer"), t["tokens"].alias("tokens")))
    both = both.select("conv_id", "window", F.size("again").alias("repeated"), written.alias("turns"))
    tail = F.lit("<|im_end|>\n")
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], tail)), "")
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).alias("n"), none.alias("learn"))

    def step(s: Column, t: Column) -> Column:
        begin = s["at"] + F.length(t["head"])
        size = F.length(t["content"]).cast("bigint")
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + 11).alias("at"), (s["n"] + 1).alias("n"),
                        F.when(t["answer"] & (s["n"] >= F.col("repeated")), F.concat(s["learn"], span)).otherwise(s["learn"]).alias("learn"))

    tokens = F.aggregate("turns", F.lit(0).cast("bigint"), lambda total, t: total + t["tokens"])
    return both.select("conv_id", "window", text.alias("text"), "repeated",
                       F.aggregate("turns", state, step)["learn"].alias("learn"), tokens.alias("tokens"))


def turns_of(text: Column) -> Column:
    """The turns written in a window's text, as an array of (role, text)."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda piece: piece != "")
    pieces = F.transform(pieces, lambda piece: F.substr(piece, F.lit(13)))
    return F.transform(pieces, lambda piece: F.struct(
        unescaped(F.replace(F.substring_index(piece, "\n", 1), F.lit("<|nl|>"), F.lit("\n"))).alias("role"),
        unescaped(F.substr(piece, F.locate("\n", piece) + 1)).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What `training_windows` kept of each conversation, read back from its texts.

    Digests cover all turns once (role, line break, text, line break) and all text to learn from.
    """
    own = F.filter(turns_of(F.col("text")), lambda t, i: i >= F.col("repeated"))
    learned = F.transform("learn", lambda s: unescaped(F.substr("text", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select("conv_id", F.length("text").alias("chars"), F.size(own).alias("n"), F.struct(
        "window", F.array_join(F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(learned, "").alias("learned")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.array_sort(F.collect_list("part")).alias("parts"))
    turns, learned = F.array_join("parts.turns", ""), F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", F.col("n_turns").cast("bigint"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
        F.size("parts").alias("n_windows"))
