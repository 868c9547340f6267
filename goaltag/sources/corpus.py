"""Scan the patent corpus and other input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATENT_SCHEMA = "publication_number string, title string, abstract string, filing_year int"
PHRASE_SCHEMA = "phrase_id bigint, phrase string"
LABELLED_SCHEMA = ("text_id bigint, text string, goal int, labels_positive int, "
                   "labels_negative int, agreement double")
PAGE_SCHEMA = "page_id bigint, url string, html string"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read patents from one ``*.parquet`` file or a ``filing_year=*`` partitioned folder.

    The schema is declared; in a partitioned folder ``filing_year`` is the partition column,
    so filters on it prune folders.
    """
    reader = spark.read.schema(PATENT_SCHEMA)
    if not path.endswith(".parquet"):
        reader = reader.option("basePath", path)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """A named input table with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def with_row_key(df: DataFrame, name: str = "doc_key") -> DataFrame:
    """Add a row identity to a table read from files that has no unique key.

    The key is a row's file (as a hash of its path) and its place in the file. It does not
    depend on how the scan is split, so it stays the same when executors come or go between
    two scans, and filters on other columns still reach the scan.
    """
    return df.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least the cluster's parallelism when the scan gives fewer
    splits (a small corpus in one Parquet row group would otherwise be analysed by one task).

    A large corpus already has many more splits than cores and is left alone, so its text is
    never shuffled for this.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
