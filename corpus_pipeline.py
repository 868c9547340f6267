"""From raw documents to packed training sequences.

Low-quality documents go first, since every later stage then has less to do; then exact
copies, which are cheap to find, and near copies, which are not. Personal data is redacted in
what is left, and the documents are packed into training sequences. Each stage reads the table
that the one before it wrote, so a stopped run has lost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm import exact_copies, near_copies, packing, personal_data, quality_rules
from goaltag.llm.store import documents, saved


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.drop_low_quality(docs, quality_rules.trusted_documents(spark, data_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_copies.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without personal data; n_chars follows the text."""
    return personal_data.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
