"""A direct, row-at-a-time evaluator of the matching semantics, used only to check the
Spark plan. It re-implements markup removal and tokenisation with Python's ``regex`` and
evaluates rule trees recursively over all span pairs."""

from __future__ import annotations

import html

import regex
from goaltag.functions.vocab import ENGLISH_STOP_WORDS

STOP = frozenset(ENGLISH_STOP_WORDS)


def strip_markup(text: str) -> str:
    text = regex.sub(r"(?s)<!--.*?-->", " ", text)
    text = regex.sub(r"(?is)<script\b.*?</script\s*>", " ", text)
    text = regex.sub(r"(?is)<style\b.*?</style\s*>", " ", text)
    text = regex.sub(r"<[\p{L}/!][^>]*>", " ", text)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                    ("&nbsp;", " "), ("&amp;", "&")):
        text = text.replace(ent, ch)
    return text


def doc_text(title, abstract) -> str:
    t = title if title else ""
    return t + (" " + abstract if abstract else "")


def tokens(text: str, blends: bool = True):
    low = strip_markup(text or "").lower()
    out, pos = [], 0
    for chunk in regex.findall(r"[\p{L}\p{N}+&\-]+", low):
        words = regex.findall(r"[\p{L}\p{N}]+", chunk)
        for w in words:
            out.append((w, pos, pos))
            pos += 1
        if blends and words and regex.search(r"[+&\-]", chunk):
            out.append((chunk, pos - len(words), pos - 1))
    return [(t, s, e) for t, s, e in out if t not in STOP]


def index(toks) -> dict:
    """Token -> set of its (start, end) spans."""
    out: dict = {}
    for t, s, e in toks:
        out.setdefault(t, set()).add((s, e))
    return out
