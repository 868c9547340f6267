"""Hard negatives against scoring every pair in plain Python."""

from __future__ import annotations

import random
from math import floor, inf, isfinite, nan

import pytest
from pyspark.sql import functions as F

from goaltag.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id long, vector string, score int"


def _rows(seed: int = 4) -> list[tuple]:
    """Made-up vectors: close ones, equal ones, ones without direction or label, and other lengths."""
    draw = random.Random(seed)
    centres = [[draw.choice((-0.5, 0.25, 0.5)) for _ in range(6)] for _ in range(4)]
    rows = [(k, [c + draw.choice((0, 0, 0.125, -0.25)) for c in draw.choice(centres)], draw.randrange(4)) for k in range(300)]
    rows += [(300, None, 1), (301, [0.5] * 6, None), (302, [nan] + [0.5] * 5, 1), (303, [inf] + [0.5] * 5, 1), (304, [None] * 6, 1),
             (305, [0.0] * 6, 1), (310, [0.5] * 3, 1), (311, [0.5] * 3, 1), (312, [0.25] * 3, 2), (None, [0.5] * 6, 1),
             (320, [], 1), (321, [], 1), (322, [], 2), (-10, [0.5] * 6, 1)]
    return rows


def _expected(rows: list[tuple]) -> set[tuple]:
    sound = [(k, [floor(256 * x) for x in v], label) for k, v, label in rows if k is not None and label is not None
             and v is not None and all(x is not None and isfinite(x) for x in v)]
    found = set()
    for anchor, own, label in sound:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), k, other) for k, v, other in sound
                        if k != anchor and len(v) == len(own))
        for falling, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(k, -s) for s, k, other in scored if other != label and 30 * -falling <= 100 * -s <= 90 * -falling]
            found |= {(anchor, positive, rank, k, -falling, s) for rank, (k, s) in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("tile", [40, hard_negatives.TILE_ROWS])
def test_negatives_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile // 4)
    rows = _rows()
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == _expected(rows)


def test_very_large_components(spark):
    rows = [(0, [3e37, 1.0], 1), (1, [2e37, 1.0], 1), (2, [1e-38, 1.0], 2), (3, [1e7, 1.0], 2)]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0).count() == 0


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in _rows()], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
