"""Streaming jobs over a data folder: ``(spark, data_dir) -> DataFrame``.

Each job streams the folder's patents table to its end (``availableNow``), so a run picks up
every file present and stops; the returned DataFrame is the job's final output. ``work_dir`` holds
its progress and output: run again with the same one, a job continues where it stopped.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.plans.catalogue import load_catalogue
from goaltag.plans.report import goal_names
from goaltag.plans.tagging import (TAGGED_COLUMNS, PreparedRules, document_hits,
                                   patent_documents, tag)
from goaltag.session import run_dir
from goaltag.sources.corpus import table_path
from goaltag.streaming.tagging import batch_totals, corpus_stream, path_exists, run_to_end, write_batch

TAGGED_SCHEMA = ("publication_number string, title_available boolean, "
                 "abstract_available boolean, sdg string")


def tag_stream(spark: SparkSession, corpus_path: str, rules: PreparedRules, out: str,
               checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Tag every corpus file as it arrives into ``out``; returns the tagged rows so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(tag(patent_documents(batch), rules), out, batch_id)

    run_to_end(corpus_stream(spark, corpus_path, max_files_per_trigger), handle, checkpoint)
    if not path_exists(spark, out):
        return spark.createDataFrame([], TAGGED_SCHEMA)
    return spark.read.parquet(out).select(*TAGGED_COLUMNS)


def count_stream(spark: SparkSession, corpus_path: str, rules: PreparedRules, out: str, checkpoint: str,
                 counts: Callable[[DataFrame], DataFrame], schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Write ``counts(hits of a batch)`` for every batch to ``out``; returns the totals so far.

    ``hits`` has one row per (patent row, matching rule) with ``publication_number``,
    ``filing_year``, ``rule_id``, ``goal``, ``section`` and ``tags``. ``schema`` names the columns of the
    counts, the number last.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = document_hits(patent_documents(batch), rules, ["publication_number", "filing_year"])
        write_batch(counts(hits), out, batch_id)

    run_to_end(corpus_stream(spark, corpus_path, max_files_per_trigger), handle, checkpoint)
    return batch_totals(spark, out, schema)


def _named_hits(hits: DataFrame) -> DataFrame:
    names = F.broadcast(goal_names(hits.sparkSession))
    return hits.join(names, hits["goal"] == names["sdg_no"])


def goal_counts(hits: DataFrame) -> DataFrame:
    return _named_hits(hits).groupBy("sdg_name").agg(F.count("*").alias("count"))


def goal_year_counts(hits: DataFrame) -> DataFrame:
    return _named_hits(hits).groupBy("filing_year", "sdg_name").agg(F.count("*").alias("hits"))


def rule_counts(hits: DataFrame) -> DataFrame:
    return hits.groupBy("rule_id").agg(F.count("*").alias("hits"))


def _setup(spark: SparkSession, data_dir: str, base: str):
    rules = PreparedRules.from_catalogue(load_catalogue(spark, data_dir))
    return rules, base, table_path(data_dir, "patents")


# ---- jobs over a data folder: (spark, data_dir) -> DataFrame -------------------------------


def stream_tag_patents(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Tag the streamed corpus; the output folder ends with every tagged row exactly once."""
    rules, base, corpus = _setup(spark, data_dir, work_dir or run_dir(spark, "stream-tag"))
    return tag_stream(spark, corpus, rules, f"{base}/tagged", f"{base}/checkpoint")


def stream_goal_hits(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running hit counts per goal name over the streamed corpus."""
    rules, base, corpus = _setup(spark, data_dir, work_dir or run_dir(spark, "stream-goal-hits"))
    return count_stream(spark, corpus, rules, f"{base}/counts", f"{base}/checkpoint", goal_counts,
                        "sdg_name string, count bigint")


def stream_goal_hits_by_year(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running hit counts per filing year and goal name; late rows of old years count too.

    Totals are kept for every (year, goal) seen, with no watermark, so nothing is dropped for
    arriving late; each batch adds at most years times goals rows.
    """
    rules, base, corpus = _setup(spark, data_dir, work_dir or run_dir(spark, "stream-goal-year"))
    return count_stream(spark, corpus, rules, f"{base}/counts", f"{base}/checkpoint", goal_year_counts,
                        "filing_year int, sdg_name string, hits bigint")


def stream_rule_hit_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running hit counts per rule over the streamed corpus."""
    rules, base, corpus = _setup(spark, data_dir, work_dir or run_dir(spark, "stream-rule-hits"))
    return count_stream(spark, corpus, rules, f"{base}/counts", f"{base}/checkpoint", rule_counts,
                        "rule_id bigint, hits bigint")
