"""A compressed full-text index over sequences of words, searched backwards.

The index keeps the Burrows-Wheeler transform of all sequences in a wavelet
matrix of packed bits. Adding a word in front of a pattern narrows the range of suffixes that
start with it. All searches advance side by side, one word at a time.
"""

from __future__ import annotations

import numpy as np

#: Windows of a stream that one search goes through; the next ones have their own.
SIDE_BY_SIDE = 32


class WaveletMatrix:
    """Counts of a symbol before a position, over bits packed 64 to a word."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        n = len(symbols)
        for level in range(max(1, (kinds - 1).bit_length()) - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            padded = np.zeros(-(-(n + 1) // 64) * 64, np.uint8)
            padded[:n] = bit
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed))])[:-1].astype(np.int64)
            self.levels.append((level, packed, ones, n - int(bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before ``ends``, plus where its run starts."""
        for level, packed, ones, zeros in self.levels:
            word = ends >> 6
            mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            before = ones[word] + np.bitwise_count(packed[word] & mask)
            ends = np.where(symbols >> level & 1, zeros + before, ends - before)
        return ends


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting prefixes of doubling length."""
    n = len(symbols)
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = rank[width:]
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank[order] = np.cumsum(new)
        if not n or rank[order[-1]] == n:
            return order
        width *= 2


class FMIndex:
    """Index of word-hash sequences, each with a number (``owners``)."""

    def __init__(self, sequences: list[np.ndarray], owners: list[int]):
        size = np.array([len(s) + 1 for s in sequences])
        words = np.concatenate([np.append(s, np.uint64(0)) for s in sequences])
        ends = np.cumsum(size) - 1
        inner = np.ones(len(words), bool)
        inner[ends] = False
        self.words = np.unique(words[inner])
        symbols = np.zeros(len(words), np.int64)  # 0 closes a sequence
        symbols[inner] = np.searchsorted(self.words, words[inner]) + 1
        order = suffix_array(symbols)
        last = symbols[order - 1]
        kinds = len(self.words) + 1
        self.matrix = WaveletMatrix(last, kinds)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
        self.runs = self.matrix.rank(np.arange(kinds), np.zeros(kinds, np.int64))
        least = [np.repeat(np.array(owners, np.int64), size)[order]]
        while 1 << len(least) <= len(order):
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        self.least = least

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Symbols of words, -1 for those that the index lacks."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        return np.where(self.words[at] == hashes, at + 1, -1) if len(self.words) else np.full(len(hashes), -1)

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes after adding a word in front; empty for -1."""
        known = np.maximum(symbols, 0)
        shift = self.starts[known] - self.runs[known]
        low, high = self.matrix.rank(known, low) + shift, self.matrix.rank(known, high) + shift
        return low, np.where(symbols < 0, low, high)

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest number among the sequences of each range that is not empty."""
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out

    def repeated_windows(self, streams: list[np.ndarray], readers: np.ndarray, window: int) -> np.ndarray:
        """Which windows of the streams occur in a sequence with a smaller number than the reader's.

        Returns a flag per word of all streams, one after the other: whether such a window
        starts there. A search starts at the end of one or more windows and goes back. If it gets to
        their first word, all of them occur; the next one then tries more windows at once. If a
        word stops it, no window that spans from there to the end does, and they are skipped.
        Long streams are searched in parts of ``SIDE_BY_SIDE`` windows, all at the same time.
        """
        length = np.array([len(s) for s in streams])
        parts = -(-np.maximum(length - window + 1, 0) // SIDE_BY_SIDE)
        of = np.repeat(np.arange(len(length)), parts)
        begin = (np.arange(len(of)) - (np.cumsum(parts) - parts)[of]) * SIDE_BY_SIDE
        base = (np.cumsum(length) - length)[of] + begin
        size = np.minimum(length[of] - begin, SIDE_BY_SIDE + window - 1)
        readers = readers[of]
        text = self.encode(np.concatenate(streams))
        found = np.zeros(len(text) + 1, np.int64)
        total = self.starts[-1]
        active = np.arange(len(size))
        first, more = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        at = first + window
        low, high = np.zeros(len(size), np.int64), np.full(len(size), total)
        while len(active):
            a = active
            lo, hi = self.extend(low[a], high[a], text[base[a] + at[a] - 1])
            ok = hi > lo
            ok[ok] = self.smallest_owner(lo[ok], hi[ok]) < readers[a[ok]]
            low[a], high[a] = lo, hi
            at[a] -= 1
            done = ok & (at[a] == first[a])
            s = a[done]
            found[base[s] + first[s]] += 1
            found[base[s] + first[s] + more[s] + 1] -= 1
            first[s] += more[s] + 1
            more[s] = 2 * more[s] + window // 2
            s = a[~ok]
            again = more[s] > 0
            blocked = at[s]
            # The windows that end before the stopping word may still occur.
            more[s] = np.where(again, np.maximum(blocked - first[s] - window, 0), 0)
            first[s] = np.where(again, first[s], blocked + 1)
            s = a[done | ~ok]
            more[s] = np.clip(more[s], 0, np.maximum(size[s] - first[s] - window, 0))
            at[s] = first[s] + window + more[s]
            low[s], high[s] = 0, total
            active = a[first[a] + window <= size[a]]
        return np.cumsum(found[:-1]) > 0
