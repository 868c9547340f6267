"""Elias-Fano coded sequences: rising numbers in little more space than their differences need.

A number's low bits are stored as they are, its high bits as a step in a bit vector, where a one
stands for a number and a zero for the next value of the high bits. Both are read where they lie,
in memory that is mapped for them alone and goes back to the system with the sequence.
"""

from __future__ import annotations

import mmap

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of an array in its own memory map."""
    room = mmap.mmap(-1, max(values.nbytes, 1))
    copy = np.frombuffer(room, values.dtype, values.size)
    copy[:] = values.ravel()
    return copy.reshape(values.shape)


def _select(blocks: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th one (from 0) in 64-bit blocks; ``before`` counts the ones before each."""
    block = np.searchsorted(before, k, "right") - 1
    left, bits, at = k - before[block], blocks[block], np.zeros(len(k), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        lower = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
        above = left >= lower
        left = np.where(above, left - lower, left)
        bits = np.where(above, bits >> np.uint64(width), bits)
        at += above * width
    return block * 64 + at


class EliasFano:
    """A sequence of non-falling unsigned numbers below 2^63, or of any 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.n = len(values)
        spare = int(values[-1]).bit_length() - self.n.bit_length() if self.n else 0
        self.n_bytes = max(0, -(-spare // 8))  # low bits, in whole bytes
        self.shift = np.uint64(8 * self.n_bytes)
        wide = self.n_bytes == 8
        high = np.zeros(self.n, np.int64) if wide else (values >> self.shift).astype(np.int64)
        self.low = mapped(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.n_bytes])
        self.buckets = int(high[-1]) + 1 if self.n else 0
        bits = np.zeros(-(-(self.n + self.buckets + 1) // 64) * 64, bool)
        bits[high + np.arange(self.n)] = True
        self.ones = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        self.zeros = ~self.ones
        self.ones_before = np.append(0, np.cumsum(np.bitwise_count(self.ones), dtype=np.int64))[:-1]
        self.zeros_before = 64 * np.arange(len(self.ones)) - self.ones_before

    def _low(self, at: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for k in range(self.n_bytes):
            total |= self.low[at, k].astype(np.uint64) << np.uint64(8 * k)
        return total

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = _select(self.ones, self.ones_before, at) - at
        return self._low(at) if self.n_bytes == 8 else high.astype(np.uint64) << self.shift | self._low(at)

    def successor(self, wanted: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | int | None = None) -> np.ndarray:
        """Place of the first number that is not below ``wanted``, among places ``first`` to ``last``."""
        wanted = wanted.astype(np.uint64)
        high = np.zeros(len(wanted), np.int64) if self.n_bytes == 8 else (wanted >> self.shift).astype(np.int64)
        inside = np.minimum(high, self.buckets)
        # The numbers with the same high bits lie between two zeros.
        start = np.where(inside > 0, _select(self.zeros, self.zeros_before, np.maximum(inside - 1, 0)) - inside + 1, 0)
        end = np.where(high < self.buckets, _select(self.zeros, self.zeros_before, inside) - inside, start)
        low = np.maximum(start, first)
        high_end = np.maximum(np.minimum(end, self.n if last is None else last), low)
        rest = wanted if self.n_bytes == 8 else wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        while True:
            open_ = np.flatnonzero(low < high_end)
            if not len(open_):
                return low
            middle = (low[open_] + high_end[open_]) // 2
            below = self._low(middle) < rest[open_]
            low[open_[below]] = middle[below] + 1
            high_end[open_[~below]] = middle[~below]

    def find(self, wanted: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | int | None = None) -> np.ndarray:
        """Place of ``wanted`` among places ``first`` to ``last``, or -1."""
        at = self.successor(wanted, first, last)
        end = np.broadcast_to(self.n if last is None else last, at.shape)
        found = at < end
        found[found] = self[at[found]] == wanted[found]
        return np.where(found, at, -1)
