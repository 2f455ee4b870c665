"""Words of UTF-8 texts as byte strings, and stable 64-bit hashes of them.

Working on bytes keeps the rules simple: ``bytes.lower`` changes A-Z alone, and every
character beyond ASCII consists of bytes from 0x80 up, which both rules keep inside words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

_LETTERS_AND_DIGITS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)
_FOLDED = bytes(_LETTERS_AND_DIGITS).lower()


def texts(column: pa.Array) -> Iterator[bytes]:
    """Each value of a string column as UTF-8 bytes, null as empty, one at a time.

    What earlier batches used goes back to the system first: workers are used again and would keep it.
    """
    pa.default_memory_pool().release_unused()
    column = column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary())
    for value in column:
        yield value.as_py() or b""


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII digits, ASCII letters and characters beyond ASCII."""
    return text.translate(_FOLDED).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.lower().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers: near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)
