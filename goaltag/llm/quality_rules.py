"""Quality rules: does a text read like trusted text or like the raw corpus?

Trigrams of bytes of all documents are hashed into ``BUCKETS`` counters, once for the raw
corpus and once for the trusted documents in it. The two smoothed multinomials give each
bucket a log-likelihood ratio, and a document's score is the mean ratio over its trigrams, so
long and short texts compare. Every document with a score below ``LEAST_SCORE`` is rejected,
and so is one that fails the base rules: fewer than ``LEAST_WORDS`` words, or more than half
of its words in three-word phrases that it repeats.

Trusted documents are named by id, and all of them are counted. Without trusted documents
every score is 0, and only the base rules reject.

Null texts count as empty and fail the base rules. Rows that repeat an id are judged one by
one. Other columns do not take part. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.statistics import text_statistics
from goaltag.llm.store import documents, likely_rows
from goaltag.llm.words import Slab, slabs
from goaltag.session import ship_package

BUCKETS = 1 << 14
LEAST_SCORE = -0.7
LEAST_WORDS = 50
#: In percent of the words.
MOST_REPEATED = 50

_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _trigrams(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each trigram of bytes within one text, and the trigrams' offsets by text."""
    data = slab.data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32), np.zeros(slab.n + 1, np.int64)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(18)
    whole = np.ones(len(codes), bool)
    edges = slab.offsets[1:-1]
    for back in (1, 2):
        whole[np.clip(edges - back, 0, len(codes) - 1)[(edges >= back) & (edges - back < len(codes))]] = False
    return codes[whole], np.append(0, np.cumsum(whole))[np.minimum(slab.offsets, len(codes))]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for slab in slabs(batch["text"]):
            total += np.bincount(_trigrams(slab)[0], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids``, with few other texts moved to find them."""
    # A semi-join would be moved before the bitmap by the optimizer.
    return likely_rows(docs, ids).join(ids.distinct().hint("merge"), "id")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted against raw; ``docs`` is (id, text)."""
    ship_package(docs.sparkSession)
    sides = docs, _chosen(docs, trusted.filter("id IS NOT NULL"))
    counted = [side.select("text").mapInArrow(_counts, "bucket long, n long").withColumn("side", F.lit(k))
               for k, side in enumerate(sides)]
    rows = counted[0].unionByName(counted[1]).groupBy("side", "bucket").agg(F.sum("n")).collect()  # at most 2 * BUCKETS
    counts = np.zeros((2, BUCKETS))
    for side, bucket, n in rows:
        counts[side, bucket] = n
    if not counts[1].any():
        return np.zeros(BUCKETS)
    shares = (counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(shares[1] / shares[0])


def _verdicts(texts: pa.Array, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """Counts, score, base_failed and kept of each text."""
    parts = []
    for slab in slabs(texts):
        found = text_statistics(slab)
        buckets, offsets = _trigrams(slab)
        sums = np.append(0, np.cumsum(ratios[buckets]))[offsets]
        part = {c: found[c] for c in _STATISTICS} | {"score": np.diff(sums) / np.maximum(np.diff(offsets), 1)}
        part["base_failed"] = ((part["n_words"] < LEAST_WORDS)
                               | (100 * part["n_repeat_words"] > MOST_REPEATED * part["n_words"]))
        part["kept"] = ~part["base_failed"] & (part["score"] >= LEAST_SCORE)
        parts.append(part)
    return {c: np.concatenate([p[c] for p in parts]) for c in parts[0]} if parts else {}


def _ratios(docs: DataFrame, trusted: DataFrame, id_column: str, text: str) -> np.ndarray:
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return likelihood_ratios(rows, trusted.select(F.col(id_column).alias("id")))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: its id, counts, score, base_failed and kept.

    ``trusted`` has the ids of the trusted documents in a column of the same name.
    """
    ratios = _ratios(docs, trusted, id_column, text)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _verdicts(batch["text"], ratios)
            if found:
                yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, found.values())], ["id", *found])

    kind = docs.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _STATISTICS)
    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(judged, f"id {kind}, {counts}, score double, base_failed boolean, kept boolean")
            .withColumnRenamed("id", id_column))


def drop_low_quality(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, judged and filtered where they are read."""
    ratios, place = _ratios(docs, trusted, id_column, text), docs.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_verdicts(batch.column(place), ratios)["kept"]))

    return docs.mapInArrow(kept, docs.schema)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that the ``labels`` table marks as good."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents``."""
    return judge_quality(documents(spark, data_dir), trusted_documents(spark, data_dir))
