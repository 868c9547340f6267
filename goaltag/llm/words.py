"""Words, word hashes and word windows of Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Those bytes never occur inside a multi-byte UTF-8 character, so the text can
be cut without decoding it. Work goes slab by slab (about one megabyte of text), which keeps
the temporary arrays small whatever the size of the Arrow batch; a longer text is a slab of
its own and is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit integers over all their bits (the splitmix64 step)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    return mix(np.arange(n, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_LINES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1 << 20))
_WORDS = np.where(_SPACE, np.uint64(0), _LINES)
_LOWER_WORDS = _WORDS.copy()
_LOWER_WORDS[ord("A"):ord("Z") + 1] = _WORDS[ord("a"):ord("z") + 1]
_LINES[0x0A] = 0
_PLACES = odd_keys(1 << 12, 7)


def _places(n: int) -> np.ndarray:
    return _PLACES if n <= len(_PLACES) else odd_keys(n, 7)


@dataclass
class Slab:
    """Consecutive texts of one column: ``data`` holds their bytes, ``offsets`` where each begins."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
        return start, end

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._bounds[1]

    @cached_property
    def lines(self) -> np.ndarray:
        """First byte of each line that has one; texts are cut at newlines only."""
        after = np.append(self.offsets[:-1], np.flatnonzero(self.data == 0x0A) + 1)
        return np.unique(after[after < len(self.data)])

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word; one more entry than texts."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.first))

    def _hashes(self, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to the next; bytes whose value is 0 do not count."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = np.diff(np.append(starts, len(self.data)))
        place = np.arange(starts[0], len(self.data)) - np.repeat(starts, lengths)
        terms = values[self.data[starts[0]:]] * _places(int(lengths.max()))[place]
        return mix(np.add.reduceat(terms, starts - starts[0]))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, of its lower-cased (A-Z) form if asked."""
        return self._hashes(self.starts, _LOWER_WORDS if lower else _WORDS)

    def line_hashes(self) -> np.ndarray:
        """A 64-bit hash of each line without its newline."""
        return self._hashes(self.lines, _LINES)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))


def slabs(column: pa.Array) -> Iterator[Slab]:
    """Cut a text column into slabs; null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Slab(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; ``size - 1`` fewer entries than words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, key in enumerate(odd_keys(size, 11)):
        total += hashes[k:k + n] * key
    return mix(total)


def joined_words(slab: Slab, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, ends, text = slab.starts[kept], slab.ends[kept], slab.text_of_word[kept]
    follows = np.append(text[1:] == text[:-1], False)[:len(text)]  # another kept word, so a separator stays
    edges = np.zeros(len(slab.data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + follows] -= 1
    stays = np.cumsum(edges[:len(slab.data)], dtype=np.int8) > 0
    separator = np.zeros(len(slab.data) + 1, bool)
    separator[ends[follows]] = True
    data = np.where(separator[:-1], np.uint8(0x20), slab.data)[stays]
    offsets = np.append(0, np.cumsum(stays))[slab.offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), slab.n, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
