"""Suffix arrays over word numbers, and binary search of many word runs at once.

Texts are one integer array with a 0 after each text, so no match runs over an end.
"""

from __future__ import annotations

import numpy as np


def suffix_array(tokens: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes there, compared by their first ``depth`` words.

    Ranks by one word are doubled to ranks by two, four and so on.
    """
    rank = tokens.astype(np.int64)
    reach = 1
    while reach < depth:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:]
        ahead[rank == 0] = 0
        pairs = rank * (int(rank.max(initial=0)) + 1) + ahead
        values, rank = np.unique(pairs, return_inverse=True)
        rank = rank.reshape(-1) + (1 if len(values) and values[0] else 0)
        reach *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def compared(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray, lengths: np.ndarray):
    """Order (-1, 0, 1) of the runs a[at_a:] and b[at_b:] within ``lengths``, and their common words."""
    order = np.zeros(len(at_a), dtype=np.int8)
    common = np.zeros(len(at_a), dtype=np.int64)
    going = np.flatnonzero(lengths > 0)
    k = 0
    while len(going):
        x, y = a[at_a[going] + k], b[at_b[going] + k]
        order[going] = np.sign(x.astype(np.int64) - y)
        going = going[(x == y) & (x > 0)]
        common[going] += 1
        k += 1
        going = going[lengths[going] > k]
    return order, common


def bounds(
    patterns: np.ndarray, at: np.ndarray, lengths: np.ndarray, tokens: np.ndarray, array: np.ndarray, after: bool
) -> np.ndarray:
    """Where each run patterns[at : at + length] would enter the suffix array.

    Before the suffixes that begin with it, or ``after`` them.
    """
    low, high = np.zeros(len(at), dtype=np.int64), np.full(len(at), len(array), dtype=np.int64)
    while len(going := np.flatnonzero(low < high)):
        middle = (low[going] + high[going]) // 2
        order, _ = compared(patterns, at[going], tokens, array[middle], lengths[going])
        right = order >= 0 if after else order > 0
        low[going[right]] = middle[right] + 1
        high[going[~right]] = middle[~right]
    return low
