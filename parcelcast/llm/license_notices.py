"""Licence notices in documents, found by matching against known wordings.

All wordings share one suffix automaton. Reading a document word by word, it tells at each word
how long a run ending there occurs in some wording, and where. Runs that follow each other both in
the document and in one wording are chained, so that a notice with changed or missing words is
still found; a chain that covers enough of its wording is a notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parcelcast.llm.text import plain_words, texts
from parcelcast.sources.tables import read_table

#: Phrases that count wherever their words stand together.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Usual wordings of licence notices, of which most must be there.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "Dedicated to the public domain under CC0 1.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Words in a run that may join a chain, and document words that may lie between two runs.
LEAST_RUN = 2
WIDEST_GAP = 4
#: Share of a notice's words that its chain must cover.
COVERED = 0.8
_PLACE = "struct<label:string,start:bigint,length:bigint,covered:double>"
FOUND = f"struct<n_words:bigint,phrases:array<{_PLACE}>,notices:array<{_PLACE}>>"


@dataclass
class State:
    length: int
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)
    phrases: list[int] = field(default_factory=list)


class Wordings:
    """A generalised suffix automaton of phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]) -> None:
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.wordings = [plain_words(x.encode()) for x in [*phrases, *(text for _, text in notices)]]
        self.n_phrases = len(phrases)
        self.numbers: dict[bytes, int] = {}
        self.states = [State(0)]
        for which, words in enumerate(self.wordings):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, self.numbers.setdefault(word, len(self.numbers) + 1))
                self.states[last].ends.append((which, at + 1))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends += state.ends
        for which in range(self.n_phrases):
            at = 0
            for word in self.wordings[which]:
                at = self.states[at].following[self.numbers[word]]
            self.states[at].phrases.append(which)
        for state in sorted(self.states[1:], key=lambda s: s.length):
            state.phrases += self.states[state.link].phrases

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].following:
            known = states[last].following[word]
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        states.append(State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].following:
            states[at].following[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            known = states[at].following[word]
            fits = states[known].length == states[at].length + 1
            states[new].link = known if fits else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """A state for the shorter runs of ``known``, which may end in more places."""
        states = self.states
        states.append(State(states[at].length + 1, states[known].link, dict(states[known].following)))
        states[known].link = new = len(states) - 1
        while at >= 0 and states[at].following.get(word) == known:
            states[at].following[word] = new
            at = states[at].link
        return new

    def found_in(self, text: bytes) -> dict:
        """What FOUND says of one text."""
        words = plain_words(text)
        phrases: list[dict] = []
        runs: list[tuple[int, int, int]] = []
        states, state, length = self.states, 0, 0
        for at, word in enumerate(map(self.numbers.get, words)):
            if not length and word is None:
                continue
            before = state, length
            while state and word not in states[state].following:
                state = states[state].link
                length = states[state].length
            if word in states[state].following:
                state, length = states[state].following[word], length + 1
            if before[1] >= LEAST_RUN and length != before[1] + 1:
                runs.append((at, *before))
            for which in states[state].phrases:
                size = len(self.wordings[which])
                if size <= length:
                    phrases.append({"label": self.labels[which], "start": at + 1 - size, "length": size, "covered": 1.0})
        if length >= LEAST_RUN:
            runs.append((len(words), state, length))
        return {"n_words": len(words), "phrases": phrases, "notices": self._notices(runs)}

    def _notices(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Chains of runs that cover COVERED of a notice; where several overlap, the fullest."""
        found = []
        pieces = sorted((which, stop - length, end - length, length) for stop, state, length in runs
                        for which, end in self.states[state].ends if which >= self.n_phrases)
        for which, own in groupby(pieces, key=lambda piece: piece[0]):
            chains: list[tuple[int, int, int, int]] = []  # start and stop in the text, stop in the wording, words
            size = len(self.wordings[which])
            for _, start, place, length in own:
                best = (start, start + length, place + length, length)
                for chain in reversed(chains):
                    if start - chain[1] > WIDEST_GAP + size:
                        break
                    overlap = max(0, chain[1] - start, chain[2] - place)
                    if start - chain[1] <= WIDEST_GAP and overlap < length and chain[3] + length - overlap > best[3]:
                        best = (chain[0], start + length, place + length, chain[3] + length - overlap)
                chains.append(best)
            found += [(words / size, words, which, start, stop) for start, stop, _, words in chains
                      if words >= COVERED * size]
        kept: list[tuple] = []
        for notice in sorted(found, key=lambda n: (-n[0], -n[1], n[3], n[2])):
            if all(notice[4] <= other[3] or other[4] <= notice[3] for other in kept):
                kept.append(notice)
        return [{"label": self.labels[which], "start": start, "length": stop - start, "covered": covered}
                for covered, _, which, start, stop in sorted(kept, key=lambda n: n[3])]


def license_notices(text: Column, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> Column:
    """Phrases and notices in each text: a column of type FOUND.

    ``phrases`` are all places of the given phrases, ``notices`` the spans of found notices with the
    share of their wording they cover; places are in words from 0. Null, empty and blank texts have
    no words and no places.
    """
    wordings = Wordings(phrases, notices)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("covered", pa.float64())])
        kind = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(place)), ("notices", pa.list_(place))])
        for batch in batches:
            yield pa.array([wordings.found_in(value) for value in texts(batch)], kind)

    return scan(text)


def license_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """doc_id with its words, places and labels; ``score`` is the fullest coverage, 1 for a phrase."""
    found = docs.select("doc_id", license_notices(docs[text_col]).alias("f")).select("doc_id", "f.*")
    joined = lambda labels: F.concat_ws(",", F.sort_array(F.array_distinct(labels)))
    notices, phrases = F.col("notices"), F.col("phrases")
    covered = F.coalesce(F.array_max(notices["covered"]), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], notices["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(covered).alias("score"), "notices")


def run_license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_report(read_table(spark, tables_dir, "documents"))
