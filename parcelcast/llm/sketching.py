"""Shingle sets of texts and their fast similarity sketches.

A sketch has ``size`` coordinates. Every round throws each set element into one hashed bin,
and a bin keeps the smallest value of the first round that reached it. After ``size`` rounds
the still empty bins are served one by one by all elements, so each coordinate is filled
whatever the set's size. Two sets agree in a coordinate with a probability equal to their
Jaccard similarity, and the share of equal coordinates concentrates around it as it does for
independent permutations, at the cost of a few hashes per element instead of ``size``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from parcelcast.llm.text import mixed, spaced_words, word_hashes

_EMPTY = np.uint64(2**64 - 1)
ELEMENTS_AT_ONCE = 500_000


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words_each`` words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    words = spaced_words(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    each = min(words_each, len(words))
    hashes = word_hashes(words)
    runs = np.full(len(words) - each + 1, each, dtype=np.uint64)
    for k in range(each):
        runs = mixed(runs + hashes[k : len(words) - each + 1 + k])
    return np.unique(runs)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; an empty set keeps the largest value in all.

    Sets are sketched in blocks of about ELEMENTS_AT_ONCE elements, which bounds the memory.
    """
    block = np.cumsum([len(s) for s in sets], dtype=np.int64) // ELEMENTS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sets)]
    return np.concatenate([_sketched(sets[a:b], size) for a, b in pairwise(cuts)])


def _sketched(sets: list[np.ndarray], size: int) -> np.ndarray:
    filled = np.full(len(sets) * size, _EMPTY, dtype=np.uint64)
    if not sets:
        return filled.reshape(0, size)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(elements):
            break
        hashes = mixed(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = (hashes % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        values = (np.uint64(turn) << np.uint64(48)) | (hashes >> np.uint64(16))
        np.minimum.at(filled, owner * size + bins, values)
        open_sets = (filled.reshape(-1, size) == _EMPTY).any(axis=1)
        if not open_sets.all():
            going = open_sets[owner]
            elements, owner = elements[going], owner[going]
    return filled.reshape(-1, size)


def band_keys(sketch_rows: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of neighbouring coordinates; the band's number is part of it."""
    split = sketch_rows.reshape(len(sketch_rows), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), split.shape[:2]).copy()
    for k in range(split.shape[2]):
        keys = mixed(keys * np.uint64(3) + split[:, :, k])
    return keys
