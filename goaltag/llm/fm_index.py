"""A compressed full-text index over word passages (FM-index on a wavelet matrix), in numpy."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(128 - len(bits) % 64, bool)), bitorder="little")
        self.blocks = packed.view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes of ``text``; each 0 ends a passage and is smaller than the next 0."""
    rank = text + np.count_nonzero(text == 0)
    rank[text == 0] = np.arange(np.count_nonzero(text == 0))
    step = 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-step] = rank[step:] + 1
        keys = rank * (len(text) + int(rank.max()) + 2) + follow
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        step *= 2
        if rank.max() == len(text) - 1 or step >= len(text):
            return order


class PassageIndex:
    """Index of word passages, each a run of ``words`` between ``offsets``."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self.passage = np.repeat(np.arange(len(lengths)), lengths + 1)
        ends = offsets[1:] + np.arange(len(lengths))
        inside = np.ones(len(self.passage), bool)
        inside[ends] = False
        self.text = np.zeros(len(inside), np.int64)
        self.text[inside] = np.unique(words, return_inverse=True)[1] + 1
        self.start = (offsets[:-1] + np.arange(len(lengths)))[self.passage]
        self.order = _suffix_order(self.text)
        self.smaller = np.append(0, np.cumsum(np.bincount(self.text)))

        rest = self.text[self.order - 1]  # the word before each sorted suffix
        self.levels = []
        for level in range(int(self.text.max()).bit_length() - 1, -1, -1):
            bits = (rest >> level) & 1 == 1
            self.levels.append((level, _Bits(bits), len(bits) - np.count_nonzero(bits)))
            rest = np.concatenate([rest[~bits], rest[bits]])
        self.first = self._down(np.arange(int(self.text.max()) + 1), np.zeros(int(self.text.max()) + 1, np.int64))

    def _down(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((word >> level) & 1 == 1, zeros + ones, at - ones)
        return at

    def _extend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes that start with ``word`` and go on from ``at`` begin."""
        return self.smaller[word] + self._down(word, at) - self.first[word]

    def repeated(self, length: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of ``length`` words that occur more than once.

        ``shared`` tells which passages stand for several equal ones; theirs count as such.
        Streams every position through the index, one word further back at a time. A position
        is given up as soon as its matching statistic, the longest stretch up to it that
        occurs elsewhere, is known to be shorter than ``length``. Returns the first word of
        each surviving window and its interval of sorted suffixes.
        """
        last = np.flatnonzero((self.text > 0) & (np.arange(len(self.text)) - self.start >= length - 1))
        low, high = self.smaller[self.text[last]], self.smaller[self.text[last] + 1]
        shared = shared[self.passage]
        for back in range(1, length):
            alive = (high - low > 1) | shared[last]
            last, low, high = last[alive], low[alive], high[alive]
            word = self.text[last - back]
            low, high = self._extend(word, low), self._extend(word, high)
        alive = (high - low > 1) | shared[last]
        return last[alive] - (length - 1), low[alive], high[alive]

    def least(self, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest of the passages' ``values`` in each interval; intervals are equal or apart."""
        lows, member = np.unique(low, return_inverse=True)
        highs = np.zeros(len(lows), np.int64)
        highs[member] = high
        sorted_values = np.append(values[self.passage[self.order]], 0)
        return np.minimum.reduceat(sorted_values, np.column_stack([lows, highs]).ravel())[::2][member] \
            if len(lows) else np.zeros(0, values.dtype)
