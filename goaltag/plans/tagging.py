"""Tag a patent corpus with every keyword rule it satisfies.

The tagging job reads the corpus with a declared schema, gives each row a key (publication
numbers repeat, so they are no row identity), matches title and abstract against the compiled
catalogue and packs each row's tags into ``[t1; t2; ...]`` ordered by ``rule_id``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.operators.match import match
from goaltag.operators.rules import CompiledRules, MatchOptions, compile_rules
from goaltag.plans.catalogue import load_catalogue, with_tags
from goaltag.session import run_dir
from goaltag.sources.corpus import (PHRASE_SCHEMA, read_table, scan_corpus, spread,
                                    table_path, with_row_key)

TAGGED_COLUMNS = ("publication_number", "title_available", "abstract_available", "sdg")


@dataclass
class PreparedRules:
    """A compiled catalogue plus ``rule_id -> goal, section, tags``."""

    compiled: CompiledRules
    tags: DataFrame

    @classmethod
    def from_catalogue(cls, catalogue: DataFrame, options: MatchOptions | None = None):
        compiled = compile_rules(catalogue, options)
        tags = with_tags(catalogue).select("rule_id", "goal", "section", "tags").cache()
        return cls(compiled, tags)


def patent_documents(corpus: DataFrame) -> DataFrame:
    """Corpus rows with ``doc_key``, the match text ``doctext`` and the availability flags.

    The key is taken from the scan unless ``corpus`` already has one.
    """
    keyed = corpus if "doc_key" in corpus.columns else with_row_key(corpus)
    return (spread(keyed)
            .withColumn("doctext", T.match_text(F.col("title"), F.col("abstract")))
            .withColumn("title_available", T.present(F.col("title")))
            .withColumn("abstract_available", T.present(F.col("abstract"))))


def document_hits(docs: DataFrame, rules: PreparedRules, carry: Sequence[str] = (),
                  fields: dict | None = None, key: str = "doc_key") -> DataFrame:
    """``key, carry..., rule_id, goal, section, tags``: one row per (document, matching rule).

    The hits are written once, so the corpus is analysed once however often they are read.
    """
    fields = fields or {"doctext": F.col("doctext")}
    hits = match(docs, fields, rules.compiled, key, carry=carry)
    path = run_dir(docs.sparkSession, "rule-hits")
    hits.write.parquet(path)
    return docs.sparkSession.read.schema(hits.schema).parquet(path).join(F.broadcast(rules.tags), "rule_id")


def pack_tags(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., sdg`` with ``sdg = '[' + tags by rule_id joined by '; ' + ']'``."""
    ordered = F.array_sort(F.collect_list(F.struct("rule_id", "tags")))
    return (hits.groupBy(*keys)
            .agg(ordered.alias("t"))
            .withColumn("sdg", F.concat(F.lit("["), F.array_join(
                F.transform("t", lambda x: x["tags"]), "; "), F.lit("]")))
            .drop("t"))


def tag(docs: DataFrame, rules: PreparedRules, with_year: bool = False) -> DataFrame:
    """Tagged rows (``TAGGED_COLUMNS``, plus ``filing_year`` if asked) of matched documents."""
    carry = ["publication_number", "title_available", "abstract_available", "filing_year"]
    packed = (pack_tags(document_hits(docs, rules), ["doc_key"])
              .join(docs.select("doc_key", *carry), "doc_key"))  # once per tagged row, not per hit
    cols = list(TAGGED_COLUMNS) + (["filing_year"] if with_year else [])
    return packed.select(*cols)


def write_tagged(tagged: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write tagged rows as zstd Parquet to a new folder; an existing one is an error."""
    writer = tagged.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patents of a data folder as documents to match."""
    return patent_documents(scan_corpus(spark, table_path(data_dir, "patents")))


def load_inputs(spark: SparkSession, data_dir: str):
    """Corpus documents and prepared rules of a data folder; rules are prepared first."""
    rules = PreparedRules.from_catalogue(load_catalogue(spark, data_dir))
    return load_documents(spark, data_dir), rules


# ---- jobs over a data folder: (spark, data_dir) -> DataFrame -------------------------------


def tag_patent_corpus(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tag every patent row, write the four columns as zstd Parquet, return what was written.

    ``output`` names the new folder to write, for other jobs to read.
    """
    docs, rules = load_inputs(spark, data_dir)
    out = output or run_dir(spark, "tagged")
    write_tagged(tag(docs, rules), out)
    return spark.read.parquet(out)


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of tagging: one row per (patent row, matching rule)."""
    docs, rules = load_inputs(spark, data_dir)
    hits = document_hits(docs, rules, ["publication_number", "filing_year"])
    return hits.select("publication_number", "filing_year", "rule_id", "tags")


def hits_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firing rule: its tag and the sorted publication numbers of the rows it matches."""
    docs, rules = load_inputs(spark, data_dir)
    hits = document_hits(docs, rules, ["publication_number"])
    return (hits.groupBy("rule_id", "tags")
            .agg(F.sort_array(F.collect_list("publication_number")).alias("publication_numbers"))
            .withColumn("hits", F.size("publication_numbers").cast("bigint")))


def untagged_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent rows that no rule matches, all four columns as read."""
    docs, rules = load_inputs(spark, data_dir)
    tagged_keys = document_hits(docs, rules).select("doc_key").distinct()
    return (docs.join(tagged_keys, "doc_key", "left_anti")
            .select("publication_number", "title", "abstract", "filing_year"))


def probe_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rules fire on each probe phrase; a phrase that fires none gives one null row."""
    rules = PreparedRules.from_catalogue(load_catalogue(spark, data_dir))
    phrases = read_table(spark, data_dir, "phrases", PHRASE_SCHEMA)
    docs = phrases.withColumn("doctext", F.coalesce("phrase", F.lit("")))
    hits = document_hits(docs, rules, key="phrase_id").select("phrase_id", "rule_id", "tags")
    return phrases.select("phrase_id").join(hits, "phrase_id", "left")


def export_goal_documents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tagged rows with their texts, goal numbers and packed tags, written by filing year.

    Only keys ride through matching; texts are joined back once per tagged row. ``output``
    names the new folder to write.
    """
    docs, rules = load_inputs(spark, data_dir)
    hits = document_hits(docs, rules)
    ordered = F.array_sort(F.collect_list(F.struct("rule_id", "tags", "goal")))
    packed = (hits.groupBy("doc_key").agg(ordered.alias("t"))
              .select("doc_key",
                      F.array_sort(F.array_distinct(F.transform(
                          "t", lambda x: x["goal"].cast("int")))).alias("goals"),
                      F.concat(F.lit("["), F.array_join(F.transform("t", lambda x: x["tags"]),
                                                        "; "), F.lit("]")).alias("sdg")))
    carry = ["publication_number", "title", "abstract", "filing_year"]
    out = docs.select("doc_key", *carry).join(packed, "doc_key").drop("doc_key")
    path = output or run_dir(spark, "goal-documents")
    out.write.partitionBy("filing_year").parquet(path)
    return spark.read.parquet(path).select(*carry, "goals", "sdg")
