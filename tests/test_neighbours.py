"""Nearest neighbours against comparing every pair, on clustered and on scattered made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from goaltag.operators import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def _check(spark, vectors: np.ndarray, least_share: float):
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], SCHEMA)
    found = neighbours.nearest_neighbours(table).toPandas()
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = unit @ unit.T
    np.fill_diagonal(true, -2)
    last = np.sort(true, axis=1)[:, -10]
    assert (found.groupby("vec_id")["rank"].apply(sorted) .map(lambda r: r == list(range(1, 11)))).all()
    assert len(found) == 10 * len(vectors) and not found.duplicated(["vec_id", "neighbour_id"]).any()
    assert np.allclose(found["similarity"], true[found["vec_id"], found["neighbour_id"]], atol=1e-6)
    assert (found["similarity"] >= last[found["vec_id"]] - 1e-6).mean() >= least_share


def test_small_tables_are_exact(spark):
    _check(spark, np.random.default_rng(1).normal(size=(300, 8)), 1.0)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_recall_with_many_cells(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "VISITORS", 150)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 16))
    vectors = centres[draw.integers(0, 20, 1500)] + spread * draw.normal(size=(1500, 16))
    vectors[:200] = vectors[0]  # a large group of equal vectors
    _check(spark, vectors, 0.95)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, -1e-30]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]),
            (8, [float("inf"), 1.0]), (9, [None, 1.0]), (10, [1.0]), (11, [1.0, 2.0, 3.0]), (12, [-1.0, -2.0, -3.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    found = {(r[0], r[1], r[2], round(r[3], 6)) for r in neighbours.nearest_neighbours(table).collect()}
    assert found == {(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0),
                     (11, 1, 12, -1.0), (12, 1, 11, -1.0)}
    assert neighbours.nearest_neighbours(table.filter("false")).count() == 0
