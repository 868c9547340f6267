"""Counts that describe a text: words, characters by kind, repeated lines and phrases."""

from __future__ import annotations

import numpy as np

from goaltag.llm.words import Slab, mix, windows

#: Characters that ordinary prose hardly uses.
SYMBOLS = b"#*$%&|<>"


def _kind(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_KINDS = {
    "n_symbols": _kind(SYMBOLS),
    "n_upper": _kind(bytes(range(ord("A"), ord("Z") + 1))),
    "n_digits": _kind(b"0123456789"),
    "n_marks": _kind(b".,;:!?"),
    "n_shouts": _kind(b"!?"),
}
_FOLLOWS = (np.arange(256) & 0xC0) == 0x80


def _distinct_per_text(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    salted = keys + mix(text)
    _, first = np.unique(salted, return_index=True)
    return np.bincount(text[first], minlength=n)


def text_statistics(slab: Slab) -> dict[str, np.ndarray]:
    """One array per count, with an entry for each text of the slab."""
    data, n = slab.data, slab.n
    counts = {name: slab.per_text(np.flatnonzero(kind[data])) for name, kind in _KINDS.items()}
    counts["n_chars"] = slab.per_text(np.flatnonzero(~_FOLLOWS[data]))
    counts["n_words"] = np.diff(slab.first)

    chars_before = np.append(0, np.cumsum(~_FOLLOWS[data]))
    word_chars = chars_before[slab.ends] - chars_before[slab.starts]
    text = slab.text_of_word
    counts["word_chars"] = np.bincount(text, word_chars, n).astype(np.int64)

    hashes = slab.word_hashes()
    counts["n_distinct"] = _distinct_per_text(hashes, text, n)

    lines = slab.lines
    has_word = np.diff(np.searchsorted(slab.starts, np.append(lines, len(data)))) > 0
    text_of_line = np.searchsorted(slab.offsets, lines, "right") - 1
    counts["n_lines"] = np.bincount(text_of_line[has_word], minlength=n)
    counts["n_dup_lines"] = counts["n_lines"] - _distinct_per_text(
        slab.line_hashes()[has_word], text_of_line[has_word], n)

    # Words inside a three-word window that occurs at least twice in the text.
    repeated = np.zeros(len(hashes), bool)
    inside = np.flatnonzero(text[:-2] == text[2:])
    _, group, size = np.unique((windows(hashes, 3) + mix(text[:-2]))[inside],
                               return_inverse=True, return_counts=True)
    again = inside[size[group] > 1]
    for k in range(3):
        repeated[again + k] = True
    counts["n_repeat_words"] = np.bincount(text[repeated], minlength=n)
    return counts
