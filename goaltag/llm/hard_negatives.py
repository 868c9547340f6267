"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every anchor is scored against all rows by the integer inner product of their vectors, whose
components are scaled by ``SCALE`` and rounded down. Its positives are its first ``POSITIVES``
other rows of the same label, and each positive opens a window of scores, from ``LOWEST`` to
``HIGHEST`` percent of its own. The first ``NEGATIVES`` rows of another label in it are returned.

Rows and anchors are dealt into tiles of bounded size, so that every pair meets in one task, which
multiplies the tile's vectors and passes on only what can still be among the first: the best
rows of the same label and then, with the windows known, the best of the others in each window.
These scores are shuffled by anchor and sorted by falling score, then id. A streaming reader opens a
window at each positive and hands out the negatives that follow, so an anchor's rows are
never held together.

Rows without an id or label, or whose vector is null or has a null or non-finite component, take no part.
Vectors of different lengths are not compared, nor are rows that share an id. Scores beyond 64 bits count as
the largest or smallest that fits. Without anchors, positives or negatives there are no rows. Other
columns do not take part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goaltag.llm.store import saved
from goaltag.session import ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: In percent of the positive's score.
LOWEST, HIGHEST = 30, 90
TILE_ROWS = 32_768
TILE_ANCHORS = 8_192
#: Scores that a task holds at once.
SCORES = 1 << 22

_SCORED = "anchor_id long, id long, score long"
_FOUND = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the narrowest type that can hold their sums."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    for kind, limit in ((np.float32, 2.0 ** 24), (np.float64, 2.0 ** 53)):
        if most < limit:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(whole, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _first(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores; of equal ones the first."""
    if len(scores) > n:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        places = np.flatnonzero(scores >= least)
        return places[np.argsort(-scores[places], kind="stable")[:n]]
    return np.arange(len(scores))


def _tile(same_label: bool, choose: Callable[[np.ndarray, dict], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Score a tile's anchors against its rows of the same or of another label.

    ``choose(scores, anchor)`` gives the places of the scores to pass on; rows come by id.
    """

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        length = np.asarray(table["vector"].combine_chunks().value_lengths())
        anchor, label, ids = (np.asarray(table[c]) for c in ("is_anchor", "label", "id"))
        found = [(np.zeros(0, np.int64),) * 3]
        for size in np.unique(length[anchor]):
            for own in np.unique(label[anchor & (length == size)]):
                asked = np.flatnonzero(anchor & (length == size) & (label == own))
                others = np.flatnonzero(~anchor & (length == size) & ((label == own) == same_label))
                if not len(others):
                    continue
                vectors, step = _vectors(table, others, size), max(1, SCORES // len(others))
                for k in range(0, len(asked), step):
                    block = asked[k:k + step]
                    windows = table["windows"].take(pa.array(block)).to_pylist()
                    for row, scores, window in zip(block, _products(_vectors(table, block, size), vectors), windows):
                        kept = np.flatnonzero(ids[others] != ids[row])
                        kept = kept[choose(scores[kept], window)]
                        found.append((np.full(len(kept), ids[row]), ids[others[kept]], scores[kept]))
        return pa.table(dict(zip(("anchor_id", "id", "score"), map(np.concatenate, zip(*found)))))

    return score


def _vectors(table: pa.Table, rows: np.ndarray, size: int) -> np.ndarray:
    values = table["vector"].take(pa.array(rows)).combine_chunks().flatten()
    return np.floor(SCALE * np.asarray(values, np.float64)).reshape(len(rows), size)


def _best_in_windows(scores: np.ndarray, windows: list[dict]) -> np.ndarray:
    chosen = [np.zeros(0, np.int64)]
    for window in windows:
        inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
        chosen.append(inside[_first(scores[inside], NEGATIVES)])
    return np.unique(np.concatenate(chosen))


def _tiles(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Rows and anchors grouped so that each pair is together in one tile."""
    across, down = -(-n_rows // TILE_ROWS) or 1, -(-n_anchors // TILE_ANCHORS) or 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    kind = "array<struct<low:long,high:long>>"
    asked = anchors.select("id", "label", "vector", "windows", F.lit(True).alias("is_anchor"),
                           part(down).alias("down"), every(across).alias("across"))
    given = rows.select("id", "label", "vector", F.lit(None).cast(kind).alias("windows"), F.lit(False).alias("is_anchor"),
                        every(down).alias("down"), part(across).alias("across"))
    return asked.unionByName(given).groupBy("across", "down")


def _handed_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted scores; each positive opens a window for the negatives after it."""
    anchor, open_ = None, []
    for batch in batches:
        found = []
        for at, score, negative, row in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "negative", "id"))):
            if at != anchor:
                anchor, open_ = at, []
            if not negative:
                open_.append([row, score, 0])
                continue
            for window in open_:
                positive, best, given = window
                if given < NEGATIVES and LOWEST * best <= 100 * score <= HIGHEST * best:
                    window[2] += 1
                    found.append((at, positive, given + 1, row, best, score))
        columns = zip(*found) if found else [()] * len(_FOUND)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64())
                                          for n, c in zip(_FOUND, columns)], list(_FOUND))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label: str = "label",
                        vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    ``is_anchor`` selects the anchors among ``vectors``; ids and labels must be integers.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                           F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
            .filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(sound))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("chosen")).first()
    anchors = rows.filter("chosen").withColumn("windows", F.array().cast("array<struct<low:long,high:long>>"))

    best = _tile(True, lambda scores, _: _first(scores, POSITIVES))
    # Rising (-score, id) is falling score, then id.
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("falling"), "id"))), 1, POSITIVES)
    positives = saved(_tiles(rows, anchors, n_rows, n_anchors).applyInArrow(best, _SCORED)
                      .groupBy("anchor_id").agg(ranked.alias("positives")), "positives")

    windows = F.transform("positives", lambda p: F.struct(
        F.ceil(-p["falling"].cast("decimal(38,0)") * LOWEST / 100).cast("long").alias("low"),
        F.floor(-p["falling"].cast("decimal(38,0)") * HIGHEST / 100).cast("long").alias("high")))
    asked = anchors.drop("windows").join(positives.select(F.col("anchor_id").alias("id"), windows.alias("windows")), "id")
    negatives = _tiles(rows, asked, n_rows, n_anchors).applyInArrow(_tile(False, _best_in_windows), _SCORED)
    opened = positives.select("anchor_id", F.inline("positives")).select("anchor_id", "id", (-F.col("falling")).alias("score"))
    return (negatives.withColumn("negative", F.lit(True)).unionByName(opened.withColumn("negative", F.lit(False)))
            .repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
            .mapInArrow(_handed_out, "anchor_id long, positive_id long, rank int, negative_id long, "
                                     "positive_score long, negative_score long"))
