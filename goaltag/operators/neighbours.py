"""The most similar vectors of each vector, by an index of cells that sets its own width.

Vectors are normalised and dealt to the nearest of some centres, which are fitted on a bounded
sample; every vector is indexed. A search visits the cells whose centres are nearest to it. How many it
must visit depends on the data: clustered vectors need a few cells, vectors that point everywhere
need most. So a bounded sample of vectors is first compared with all others, and the search
visits as many cells as hold ``RECALL`` of their true neighbours.

A cell's vectors and its visitors are cut into tiles of bounded size. A tile is one matrix product
and passes on the best matches of each visitor only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goaltag.session import run_dir, ship_package

CELL_ROWS = 8_192
#: Visitors of a cell in one tile.
VISITORS = 8_192
MOST_CELLS = 4_096
#: Vectors from which the centres are fitted, per cell and in all, and those that measure the recall.
SAMPLE_PER_CELL = 32
SAMPLE_ROWS = 50_000
PROBES = 256
RECALL = 0.975


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors, one a row; all have the same length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, n_cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``n_cells`` groups of unit vectors (spherical k-means)."""
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:n_cells]]
    for _ in range(rounds):
        cell = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """Per row, the places of its ``n`` highest scores in any order."""
    if scores.shape[1] <= n:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(-scores, n - 1, axis=1)[:, :n]


def _placed(centres: np.ndarray, visits: int) -> Callable:
    """Add the ``visits`` nearest cells to each row, its own cell first."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, CELL_ROWS):
                part = batch.slice(k, CELL_ROWS)
                near = _matrix(part["vector"]) @ centres.T
                cells = np.argsort(-near, axis=1, kind="stable")[:, :visits].astype(np.int32)
                offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["vector"], pa.ListArray.from_arrays(offsets, pa.array(cells.ravel()))],
                    ["id", "vector", "cells"])

    return place


def _needed_visits(rows: DataFrame, centres: np.ndarray, probes: pa.Table, n: int) -> int:
    """How many cells hold ``RECALL`` of the true neighbours of the probes, which all rows are compared with."""
    wanted, ids = _matrix(probes["vector"]), np.asarray(probes["id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"])
            scores = np.where(ids[:, None] == np.asarray(batch["id"]), -2.0, wanted @ vectors.T)
            best = _best(scores, n)
            cell = (vectors @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(ids)), best.shape[1])), pa.array(np.take_along_axis(scores, best, 1).ravel()),
                 pa.array(cell[best].ravel())], ["probe", "similarity", "cell"])

    first = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("similarity")))
    found = (rows.select("id", "vector").mapInArrow(compare, "probe long, similarity double, cell long")
             .filter("similarity >= -1.5").withColumn("rank", first).filter(F.col("rank") <= n).toArrow())  # n a probe
    order = np.argsort(np.argsort(-(wanted @ centres.T), axis=1, kind="stable"), axis=1)
    rank = np.sort(order[np.asarray(found["probe"]), np.asarray(found["cell"])])
    return int(rank[min(len(rank) - 1, int(np.ceil(RECALL * len(rank))))]) + 1 if len(rank) else 1


def _matched(n: int) -> Callable[[pa.Table], pa.Table]:
    def match(table: pa.Table) -> pa.Table:
        visitor = np.asarray(table["visitor"])
        asked, given = table.filter(pa.array(visitor)), table.filter(pa.array(~visitor))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(given):
            vectors, ids, askers = _matrix(given["vector"]), np.asarray(given["id"]), np.asarray(asked["id"])
            wanted = _matrix(asked["vector"])
            for k in range(0, len(askers), 512):
                scores = np.where(askers[k:k + 512, None] == ids, -2.0, wanted[k:k + 512] @ vectors.T)
                best = _best(scores, n)
                scores = np.take_along_axis(scores, best, 1)
                real = scores > -1.5
                rows = np.broadcast_to(askers[k:k + 512, None], best.shape)
                found.append((rows[real], ids[best[real]], scores[real]))
        return pa.table(dict(zip(("id", "neighbour_id", "similarity"), map(np.concatenate, zip(*found)))))

    return match


def _of_one_length(rows: DataFrame, n: int, n_rows: int) -> DataFrame:
    spark = rows.sparkSession
    n_cells = min(MOST_CELLS, -(-n_rows // CELL_ROWS))
    size = min(SAMPLE_ROWS, max(SAMPLE_PER_CELL * n_cells, PROBES))
    sample = rows.orderBy(F.xxhash64("id", F.lit(7))).limit(size).toArrow()  # at most SAMPLE_ROWS
    centres = fit_centres(_matrix(sample["vector"]), n_cells)
    visits = _needed_visits(rows, centres, sample.slice(0, PROBES), n) if n_cells > 1 else 1

    path = run_dir(spark, "cells")
    rows.mapInArrow(_placed(centres, visits), "id long, vector array<double>, cells array<int>").write.parquet(path)
    placed = spark.read.parquet(path)
    visited = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("visitors"))
    held = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per cell: at most MOST_CELLS.
    parts = F.broadcast(held.join(visited, "cell").select(
        "cell", F.ceil(F.col("rows") / CELL_ROWS).cast("int").alias("across"),
        F.ceil(F.col("visitors") / VISITORS).cast("int").alias("down")))

    def own(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int").alias(count)

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(count)

    given = (placed.select("id", "vector", F.col("cells")[0].alias("cell")).join(parts, "cell")
             .select("id", "vector", F.lit(False).alias("visitor"), "cell", own("across"), every("down")))
    asked = (placed.select("id", "vector", F.explode("cells").alias("cell")).join(parts, "cell")
             .select("id", "vector", F.lit(True).alias("visitor"), "cell", every("across"), own("down")))
    return (given.unionByName(asked).groupBy("cell", "across", "down")
            .applyInArrow(_matched(n), "id long, neighbour_id long, similarity double"))


def nearest_neighbours(vectors: DataFrame, n: int = 10, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, rank, neighbour_id, similarity``: the ``n`` rows most similar to each row by cosine.

    Vectors that are null, empty or all zeros, or hold a null or non-finite element, neither search
    nor are found; vectors of different lengths are not compared. Ids must be distinct integers.
    About ``RECALL`` of the rows are true neighbours; the others are nearly as similar.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter("id IS NOT NULL AND vector IS NOT NULL").filter(sound))
    found = spark.createDataFrame([], "id long, neighbour_id long, similarity double")
    for length, n_rows in rows.groupBy(F.size("vector")).count().collect():  # one row per length in use
        found = found.unionByName(_of_one_length(rows.filter(F.size("vector") == length), n, n_rows))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select(F.col("id").alias(id_column), F.col("rank").cast("int").alias("rank"), "neighbour_id",
                    F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "similarity")).alias("similarity")))
