"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of consecutive words that repeats a block of ``period`` words: words that far
apart are equal, no shorter block will do, and neither neighbour continues the pattern. Runs
of at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` blocks are reported, and a text is
collapsed by keeping the first block of each run.

Each text is searched by seeds. A run with a period up to 16 holds a phrase of 16 words that
returns one period later, and in a run with a period of up to ``k`` words a phrase of ``k`` words
does, so phrases of 16, 32, 64 ... words find runs of every period, each by the next occurrence
of a phrase in the same text. A phrase can return only where both its halves do, which leaves
little of most texts after the first round. Each pair of occurrences is extended word by word in
both directions; a table of how far each distance has been covered spares repeated extensions.

Words are runs without ASCII white space, compared unchanged. Null texts and texts without words
have no runs. Rows that repeat an id are searched one by one. Other columns do not take part. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goaltag.llm.words import Slab, joined_words, mix, slabs, windows
from goaltag.session import ship_package

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: The shortest overlap of a run with itself, one period later, that these limits leave.
SEED_WORDS = 16

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words two stretches have in common."""
    at, step = 0, 64
    while at < len(a):
        differ = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 4
    return len(a)


def _extended(slab: Slab, words: np.ndarray, first: np.ndarray, lag: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs (first word, length, period) around pairs of occurrences ``lag`` words apart."""
    order = np.lexsort((first, lag))
    first, lag = first[order], lag[order]
    new = np.append(True, (np.diff(first) != 1) | (np.diff(lag) != 0))[:len(first)]
    covered: dict[int, int] = {}
    for at, period in zip(first[new].tolist(), lag[new].tolist()):
        if at < covered.get(period, 0):
            continue
        text = slab.text_of_word[at]
        low, high = int(slab.first[text]), int(slab.first[text + 1])
        end = at + _agreeing(words[at:high - period], words[at + period:high])
        start = at - _agreeing(words[low:at][::-1], words[low + period:at + period][::-1])
        covered[period] = end
        length = end - start + period
        if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
            yield start, length, period


def periodic_runs(slab: Slab) -> list[tuple[int, int, int]]:
    """All runs (first word in the slab, length, period) by first word, then period."""
    words, text = slab.word_hashes(), slab.text_of_word
    longest = int(np.diff(slab.first).max(initial=0))
    found, size, phrases = [], SEED_WORDS, windows(words, SEED_WORDS)
    at = np.flatnonzero(text[:len(phrases)] == text[SEED_WORDS - 1:])
    while len(at) and (size == SEED_WORDS or LEAST_REPEATS * (size // 2 + 1) <= longest):
        keys = phrases[at] + mix(text[at])
        order = np.argsort(keys, kind="stable")
        again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        first, following = at[order[again]], at[order[again + 1]]
        lag = following - first
        own = (lag <= size) & ((lag > size // 2) | (size == SEED_WORDS))
        found += _extended(slab, words, first[own], lag[own])
        # Phrases of twice the size, where both halves occur again.
        repeated = np.zeros(len(phrases), bool)
        repeated[first] = repeated[following] = True
        at = np.flatnonzero(repeated[:-size] & repeated[size:])
        phrases = mix(mix(phrases[:-size]) + phrases[size:])
        size *= 2
        at = at[text[at] == text[at + size - 1]]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slab in slabs(batch["text"]):
            runs: list[list[dict[str, int]]] = [[] for _ in range(slab.n)]
            kept = np.ones(len(slab.starts), bool)
            for start, length, period in periodic_runs(slab):
                text = slab.text_of_word[start]
                runs[text].append({"start": start - int(slab.first[text]), "length": length, "period": period})
                kept[start + period:start + length] = False
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(slab.row, slab.n), pa.array(np.diff(slab.first)), pa.array(runs, RUNS),
                 joined_words(slab, kept)], ["id", "n_words", "runs", "collapsed_text"])


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_words, runs and collapsed_text.

    ``runs`` has the start (word number from 0), length and period of each run, all in words.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(_searched, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                   "collapsed_text string")
            .withColumnRenamed("id", id_column))


def strongest_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, the one with most repeats, and digests of the results.

    Among runs with equally many repeats the first one counts, then the one with the shorter
    period; without runs its columns are null. ``exponent_milli`` is 1000 times length by period,
    rounded down.
    """
    found = find_periodic_runs(docs, id_column, text)
    # Repeats are compared as fractions, by cross-multiplication, so that no rounding decides.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    found = found.withColumn("best", best)
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"))
