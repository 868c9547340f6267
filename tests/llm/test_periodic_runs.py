"""Periodic runs against a search of every period at every word."""

from __future__ import annotations

import random
from hashlib import sha256

from goaltag.llm import periodic_runs
from tests.llm.made_up import WORD, by_id, documents, texts


def _smallest_period(words: list[str]) -> int:
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:len(words) - q])


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(24, 3 * q) and _smallest_period(words[at:end + q]) == q:
                found.append((at, end - at + q, q))
            at = max(end, at) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _periodic(seed: int = 3) -> list[str]:
    """Made-up texts with periodic stretches, some inside or beside others."""
    draw = random.Random(seed)
    rows = []
    for period in (1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 50):
        block = draw.choices("abcdefgh", k=period)
        length = draw.randint(max(23, 3 * period - 1), 4 * period + 30)
        rows.append(" ".join(draw.choices("xyz", k=9) + (block * length)[:length] + draw.choices("uvw", k=9)))
    inner = ["p"] * 30 + ["q"]
    rows += [" ".join(inner * 4), " ".join(rows[:4]), "a b " * 11 + "a", "a b " * 12, " ".join(draw.choices("ab", k=600)),
             " ".join(["a", "b", "a"] * 8 + ["b", "a"] * 12), "\n".join(draw.choices(["one two", "three"], k=200))]
    return rows


def test_runs_equal_brute_force(spark):
    rows = texts() + _periodic()
    found = by_id(periodic_runs.find_periodic_runs(documents(spark, rows)), "n_words", "runs", "collapsed_text")
    digests = by_id(periodic_runs.strongest_runs(documents(spark, rows)), "n_runs", "start", "length", "period",
                    "exponent_milli", "runs_sha256", "collapsed_sha256")
    n = 0
    for k, text in enumerate(rows):
        words = WORD.findall(text or "")
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]  # the long text says one word only
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(w for at, w in enumerate(words) if at not in dropped)
        assert found[k] == (len(words), [tuple(r) for r in runs], kept)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert digests[k] == (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                              sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest())
        n += len(runs)
    assert n > 20


def test_no_documents(spark):
    assert periodic_runs.strongest_runs(documents(spark, [])).count() == 0
