"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
alternation, the assistant last. Each row can be kept, given another role or deleted, and turns
without text can be inserted. All ways to do this form a lattice: a node is a place between two
rows and what the repaired conversation ended with so far, an arc is one edit with its cost.

The shortest way is found by an auction. A node's price is a lower bound of the cost from there to
the end. A path grows along the arc that is cheapest with the price behind it; where its last node
is priced too low, the price rises and the path draws back by one node. Starting from the last
places, each path soon meets nodes with final prices, so the work grows with the number of rows.
Arcs whose cost equals the difference of the final prices lie on a shortest way; from the first
node the one with the smallest letter is followed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: What a conversation may go on with after nothing, a system, a user and an assistant turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
SOUND_PAIRS = {"su", "ua", "au"}

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_WHITE = "".join(map(chr, (0x20, *range(0x09, 0x0E))))
REPAIR = pa.struct([
    ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
_REPAIR_DDL = ("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
               "repaired_sha256:string,repaired:array<struct<role:string,text:string>>>")


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text) row: blank, duplicate, truncated, or None."""
    seen: set[tuple[str, str]] = set()
    found: list[str | None] = []
    for row in rows:
        if not _VISIBLE.search(row[1]):
            found.append("blank")
        elif row in seen:
            found.append("duplicate")
        else:
            found.append(None if row[1].rstrip(_WHITE)[-1] in ".!?" else "truncated")
        seen.add(row)
    return found


def arcs(at: int, last: str, initials: str, row_faults: list[str | None]) -> list[tuple[int, str, int, str]]:
    """(cost, letter, place, last role) of each edit that is possible at a node, letters ascending."""
    turn = NEXT[last].replace("s", "")
    found = [(INSERT_COST, INSERT, at, turn)]
    if at == len(initials):
        return found
    fault = row_faults[at]
    found.insert(0, (DELETE_COST, DELETE, at + 1, last))
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED_COST if fault else 0
        if initials[at] and initials[at] in NEXT[last]:
            found.append((more, KEEP, at + 1, initials[at]))
        if initials[at] != turn:
            found.append((more + REROLE_COST, REROLE, at + 1, turn))
    return found


def cheapest_edits(initials: str, row_faults: list[str | None]) -> tuple[int, str]:
    """The least cost of a repair, and the letters of its edits; of equally cheap ones the smallest.

    ``initials`` has one letter per row, and a space for a role without one.
    """
    size = len(initials)
    price = [dict.fromkeys(NEXT, 0) for _ in range(size + 1)]
    final = {(size, last) for last in ENDS}
    for place in range(size, -1, -1):
        if place < size:
            price[place] = dict.fromkeys(NEXT, min(price[place + 1].values()))
        for end in NEXT:
            path = [(place, end)]
            while path[-1] not in final:
                at, last = path[-1]
                least, then = min((cost + price[to][role], (to, role)) for cost, _, to, role in arcs(at, last, initials, row_faults))
                if price[at][last] == least:
                    path.append(then)
                    continue
                price[at][last] = least
                if len(path) > 1:
                    path.pop()
            final.update(path)
    at, last, letters = 0, "", []
    while price[at][last] or at < size or last not in ENDS:
        letter, at, last = next((letter, to, role) for cost, letter, to, role in arcs(at, last, initials, row_faults)
                                if price[at][last] == cost + price[to][role])
        letters.append(letter)
    return price[0][""], "".join(letters)


def repaired(rows: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The rows after the edits."""
    found: list[tuple[str, str]] = []
    last, left = "", iter(rows)
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[NEXT[last].replace("s", "")]
        found.append((role, text))
        last = role[0]
    return found


def repair(rows: list[tuple[str, str]]) -> dict:
    """REPAIR of one conversation, whose (role, text) rows are in order."""
    initials = "".join(role[:1] or " " for role, _ in rows)
    row_faults = faults(rows)
    cost, letters = cheapest_edits(initials, row_faults)
    result = repaired(rows, letters)
    return {
        **{name: row_faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(initials[i : i + 2] not in SOUND_PAIRS for i in range(len(initials) - 1)),
        "cost": cost, "audit": letters,
        "repaired_sha256": hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest(),
        "repaired": [{"role": role, "text": text} for role, text in result]}


def _repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([repair([(row["role"], row["text"]) for row in rows.as_py()]) for rows in batch], REPAIR)


def _or_space(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(" "))


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text) with its faults and its repair.

    Columns: conv_id, ``gaps`` (missing turn numbers between the smallest and the largest), the
    numbers of ``blank``, ``duplicate`` and ``truncated`` rows, each row counting for its first fault,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``, ``audit`` (a letter per
    edit: D, I, K or R), ``repaired_sha256`` and ``repaired`` (role, text).

    Rows are read in the order of their turns, nulls first, and rows of one turn in the order of role
    and text. A null role or text is a space, so the one needs a new role and the other is blank.
    Rows without a conversation are left out. A conversation is hashed as one text, so it must fit
    into a task, though no two need to share one.
    """
    rows = rows.where("conv_id is not null").select("conv_id", "turn", _or_space("role").alias("role"), _or_space("text").alias("text"))
    whole = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"),
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"))
    found = whole.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"), F.arrow_udf(_repairs, _REPAIR_DDL)("rows").alias("r"))
    return found.select("conv_id", "gaps", "r.*")
