"""Invented documents for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, kept string, row int, spans string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int = 5) -> list[str | None]:
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", "naïve", "the", "The"]
    base = [" ".join(draw.choices(vocabulary, k=draw.randint(3, 120))) for _ in range(40)]
    found: list[str | None] = list(base)
    for text in base[:25]:
        words = text.split()
        for edits in (1, 2, 4):
            changed = list(words)
            for _ in range(edits):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            found.append(" ".join(changed))
    passage = " ".join(draw.choices(vocabulary, k=30))
    found += [f"{a}\n{passage}\t{b}" for a, b in zip(base[:8], base[8:16])]
    found += [base[0], base[0], base[0].upper(), None, None, "", "", " \n", "x" * 50_000, "ab " * 20_000]
    return found


def documents(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame(
        [(k, t, "en", f"s{k % 3}", 0, 7, "x", 1, "y") for k, t in enumerate(rows)], SCHEMA)


def by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.select("doc_id", *columns).collect()}
