"""Quality classifier: kernel ridge regression on document statistics, calibrated to a share.

Each document is described by ratios of its counts (letters per word, share of capitals, of
symbols, of repeated words and lines, and so on). Random Fourier features approximate a
Gaussian kernel over them, so the kernel model is a linear one. Its normal equations are sums
over rows: every partition adds up its own matrix, Spark adds the partitions' cells, and the
driver solves one system of ``FEATURES`` unknowns whatever the number of labels. Isotonic
regression over at most ``LEVELS`` score levels then turns scores into the share of good
documents at that score.

Labels, language, source and id are never inputs of a score. Where a document has several
labels, each counts; null labels do not. Without any usable label every score is 0.5. Null
texts count as empty and get a score like any other. Rows that repeat an id are scored one by
one. Other columns do not take part. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.statistics import text_statistics
from goaltag.llm.store import documents, saved
from goaltag.llm.words import Slab, slabs
from goaltag.session import ship_package

FEATURES = 160
KERNEL_WIDTH = 2.0
RIDGE = 1e-3
LEVELS = 1000
#: Score from which a document is predicted to be good.
THRESHOLD = 0.3


def _description(slab: Slab) -> np.ndarray:
    """One row of statistics per text."""
    c = {k: v.astype(float) for k, v in text_statistics(slab).items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    root = lambda part, whole: np.sqrt(part / whole)
    return np.stack([
        np.log1p(c["n_words"]) / 4, c["word_chars"] / words / 5, root(c["n_upper"], chars) * 3,
        root(c["n_symbols"], chars) * 4, root(c["n_digits"], chars) * 3, root(c["n_marks"], chars) * 4,
        root(c["n_shouts"], chars) * 4, root(c["n_distinct"], words) * 2,
        root(c["n_dup_lines"], lines) * 2, root(c["n_repeat_words"], words) * 2,
        np.log1p(words / lines) / 2], axis=1)


N_STATISTICS = 11


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slab in slabs(batch["text"]):
            rows = _description(slab)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(slab.row, slab.n), pa.array(list(rows), pa.list_(pa.float64()))],
                ["id", "statistics"])


def _fourier(statistics: np.ndarray) -> np.ndarray:
    """Random Fourier features, the same in every task, and a constant one."""
    draw = np.random.default_rng(17)
    frequencies = draw.normal(size=(N_STATISTICS, FEATURES - 1)) / KERNEL_WIDTH
    waves = np.cos(statistics @ frequencies + draw.uniform(0, 2 * np.pi, FEATURES - 1))
    return np.append(waves * np.sqrt(2 / FEATURES), np.ones((len(statistics), 1)), axis=1)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["statistics"].flatten()).reshape(-1, N_STATISTICS)


def _normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((FEATURES, FEATURES + 1))
    for batch in batches:
        waves = _fourier(_rows(batch))
        total += waves.T @ np.column_stack([waves, np.asarray(batch["label"])])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def _scorer(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(_fourier(_rows(batch)) @ weights, 0, 1)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(raw)], ["id", "label", "raw"])
    return score


def isotonic(levels: np.ndarray, means: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to ``means``, as points to interpolate between."""
    blocks: list[list[float]] = []
    for level, mean, size in zip(levels, means, sizes):
        blocks.append([level, mean, size])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            x, y, n = blocks.pop()
            u, v, m = blocks[-1]
            blocks[-1] = [(u * m + x * n) / (m + n), (v * m + y * n) / (m + n), m + n]
    points = np.array(blocks)
    return points[:, 0], points[:, 1]


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: its id, score (0 to 1) and predicted (0 or 1).

    ``labels`` has the id column and ``label``, 1 for good and 0 for bad.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    described = saved(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
                      .mapInArrow(_describe, f"id {kind}, statistics array<double>"), "statistics")
    known = labels.select(F.col(id_column).alias("id"), F.col("label").cast("double")).filter("label IS NOT NULL")
    examples = saved(described.join(known, "id"), "examples")

    cells = (examples.mapInArrow(_normal_equations, "cell long, value double")
             .groupBy("cell").agg(F.sum("value")).collect())  # FEATURES * (FEATURES + 1) rows
    total = np.zeros(FEATURES * (FEATURES + 1))
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(FEATURES, FEATURES + 1)
    n_examples = total[-1, -2]
    if n_examples:
        ridge = RIDGE * n_examples / FEATURES * np.eye(FEATURES)
        scorer = _scorer(np.linalg.solve(total[:, :-1] + ridge, total[:, -1]))
        level = F.round(F.col("raw") * LEVELS)
        steps = np.array(sorted(tuple(r) for r in examples.mapInArrow(scorer, f"id {kind}, label double, raw double")
                                .groupBy(level / LEVELS).agg(F.avg("label"), F.count(F.lit(1))).collect()))
        points = isotonic(*steps.T)
    else:
        scorer, points = _scorer(np.zeros(FEATURES)), (np.zeros(1), np.full(1, 0.5))

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scorer(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.interp(batch["raw"], *points))], ["id", "score"])

    return (described.withColumn("label", F.lit(0.0))
            .mapInArrow(calibrated, f"id {kind}, score double")
            .select(F.col("id").alias(id_column), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``, learning from the labels of four fifths of the ids."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
              .select("doc_id", F.col("quality").alias("label")))
    return score_quality(documents(spark, data_dir), labels).withColumn("held_out", held_out)
