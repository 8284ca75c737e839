"""An FM-index over a text of numbered words: backward search by wavelet-tree ranks.

Symbol 0 ends the text and symbol 1 parts its pieces; words are numbered from 2.  Searches run for
all phrases at once.  The index keeps every eighth suffix position and walks to the next one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order of a text that ends with its only 0, by prefix doubling."""
    n = len(text)
    wide = np.append(text, 0).astype(np.int64)
    key = wide[:n] << 32 | wide[1:]
    order = np.argsort(key)
    sorted_key = key[order]
    new = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
    # A suffix's rank is where its group of still equal suffixes begins.
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = start
    known, open_ = 2, np.arange(n)
    while True:
        alone = new & np.append(new[1:], True)
        open_, group = open_[~alone], start[~alone]
        if not len(open_):
            return order
        members = order[open_]
        key = rank[np.minimum(members + known, n - 1)]
        by = np.lexsort((key, group))
        members, key, group = members[by], key[by], group[by]
        order[open_] = members
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        start = np.maximum.accumulate(np.where(new, open_, 0))
        rank[members] = start
        known *= 2


class _Bits:
    """A bit string with fast counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class FMIndex:
    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_array(text)
        self.last = text[order - 1]
        self.depth = max(1, int(symbols - 1).bit_length())
        counts = np.bincount(text, minlength=2**self.depth)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        # Each level of the tree holds one bit of every symbol, grouped by the bits above it.
        self.levels, symbol = [], self.last
        for level in range(self.depth):
            bit = (symbol >> (self.depth - 1 - level)) & 1
            self.levels.append(_Bits(bit.astype(bool)))
            top = symbol >> (self.depth - 1 - level)
            symbol = symbol[np.argsort(top.astype(np.uint16) if level < 16 else top, kind="stable")]
        sampled = order % SAMPLE == 0
        self.sampled, self.positions = _Bits(sampled), order[sampled]
        self.is_sampled = sampled

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before a row."""
        for level, bits in enumerate(self.levels):
            below = self.depth - level
            node = self.smaller[symbol >> below << below]
            before = bits.ones(node)
            ones = bits.ones(node + at) - before
            at = np.where((symbol >> (below - 1)) & 1, ones, at - ones)
        return at

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of suffixes that begin with each phrase: from and to.

        ``phrases`` has one right-aligned phrase a row, with -1 before shorter ones.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            on = np.flatnonzero((symbol >= 0) & (high > low))
            c = symbol[on]
            low[on], high[on] = (self.smaller[c] + self._rank(c, x[on]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, from the nearest sampled position before each."""
        rows = rows.copy()
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.is_sampled[rows])
        while len(walking):
            c = self.last[rows[walking]]
            rows[walking] = self.smaller[c] + self._rank(c, rows[walking])
            steps[walking] += 1
            walking = walking[~self.is_sampled[rows[walking]]]
        return self.positions[self.sampled.ones(rows)] + steps
