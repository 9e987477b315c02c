"""Words, word hashes and shingles of whole batches of texts, in NumPy.

A word is a longest run of bytes other than ASCII white space (0x20 and
0x09-0x0D). Texts are read straight from Arrow's buffers, so the work per byte
is a few vector operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is one block of its own.
BLOCK_BYTES = 1 << 20
#: Odd multiplier of the polynomial hashes (modulo 2**64) and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes between terms: all of ASCII but digits and letters.
PUNCTUATION = np.arange(256) < 0x80
for _first, _last in ("09", "AZ", "az"):
    PUNCTUATION[ord(_first):ord(_last) + 1] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them may be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(base: int, n: int) -> np.ndarray:
    out = np.full(max(1, n), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_kept_table = lru_cache(maxsize=4)(_table)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; only the table for usual blocks is kept."""
    return _kept_table(base, BLOCK_BYTES + 1)[:n] if n <= BLOCK_BYTES + 1 else _table(base, n)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins (and the end)."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take up to ``limit`` bytes together."""
    for batch in batches:
        column = batch.column(text)
        size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


class Words:
    """The words of a block of texts: where each starts and ends, and its text's number.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``solid`` marks the bytes of words.
    ``between`` marks the byte values that separate words, ASCII white space unless given.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE):
        self.data, self.offsets = buffers(texts)
        if lower:
            self.data = _LOWER[self.data]
        self.solid = solid = ~between[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1] | edge[1:-1]
        last[:-1] &= ~solid[1:] | edge[1:-1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``longest`` bytes."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers(BASE, len(self.data)), out=sums[1:])
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((sums[ends] - sums[self.starts]) * powers(INVERSE, len(self.data) + 1)[self.starts])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; entry ``i`` covers ``i .. i + size - 1``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(BASE)
        out += hashes[k:k + n]
    return mix(out)
