"""Exact duplicates: frequent texts are settled before the shuffle, the rest by it.

A Misra-Gries pass over the text digests (Spark's frequent-item aggregate) names every digest
held by more than one row in ``1 / SUPPORT``, with some rarer ones among them. One aggregation
counts the named digests exactly and finds the row that stays, which gives at most
``1 / SUPPORT`` rows to broadcast. Copies of a frequent text are then removed where they are
read, and only one winner per frequent text and the rows of rarer texts are shuffled by digest,
so no digest can fill a task.

Texts are equal when they are identical; null counts as an empty text, and empty texts are
copies of each other. The row with the largest id stays; a null id loses to any other. Where
rows repeat both text and id, one of them stays. Other columns, whatever their names, do not
take part. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goaltag.llm.store import documents, saved

#: Share of the rows above which a text is sure to be treated as frequent.
SUPPORT = 0.001

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def digest(text: str) -> F.Column:
    """SHA-256 of a text column's UTF-8 bytes in lowercase hex."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def frequent_texts(digests: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size) of the frequent digests, at most ``1 / SUPPORT`` rows.

    ``digests`` has the columns ``id`` and ``text_sha256``.
    """
    named = (digests.stat.freqItems(["text_sha256"], SUPPORT)
             .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    counted = (digests.join(F.broadcast(named), "text_sha256")
               .groupBy("text_sha256")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return saved(counted.filter("group_size > 1"), "frequent-texts")


def _ranked(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Rows that still compete, with keep_id, group_size and kept."""
    same = Window.partitionBy("text_sha256")
    best_first = same.orderBy(F.col("id").desc_nulls_last())
    competing = (rows.join(F.broadcast(frequent), "text_sha256", "left")
                 .filter(F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))))
    return (competing
            .withColumn("kept", F.row_number().over(best_first) == 1)
            .withColumn("keep_id", F.max("id").over(same))
            .withColumn("group_size", F.coalesce("group_size", F.count(F.lit(1)).over(same))))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256."""
    digests = saved(docs.select(F.col(id_column).alias("id"), digest(text).alias("text_sha256")),
                    "text-digests")
    frequent = frequent_texts(digests)
    removed = (digests.join(F.broadcast(frequent), "text_sha256")
               .filter(~F.col("id").eqNullSafe(F.col("keep_id")))
               .withColumn("kept", F.lit(False)))
    columns = [F.col("id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"]
    return _ranked(digests, frequent).select(columns).unionByName(removed.select(columns))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with the columns of ``docs``."""
    rows = docs.select(F.col(id_column).alias("id"), digest(text).alias("text_sha256"),
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    frequent = frequent_texts(saved(rows.select("id", "text_sha256"), "text-digests"))
    return _ranked(rows, frequent).filter("kept").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all ``documents``."""
    return mark_copies(documents(spark, data_dir))
