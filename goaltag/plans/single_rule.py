"""Single rules as corpus filters: the patent rows a rule matches.

Each job compiles one rule (or a handful) and keeps the patent rows that satisfy it where they
are read, so repeated rows stay repeated and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.operators.match import match
from goaltag.operators.rules import MatchOptions, compile_rules
from goaltag.plans.tagging import patent_documents
from goaltag.sources.corpus import scan_corpus, table_path

PATENT_COLUMNS = ("publication_number", "title", "abstract", "filing_year")


def filter_by_rule(docs: DataFrame, rule: str, options: MatchOptions | None = None,
                   fields: dict | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``docs`` (with ``doc_key``) that satisfy one rule; nothing if it is rejected.

    ``columns`` names those to return, all unless given.
    """
    spark = docs.sparkSession
    opts = options or MatchOptions()
    compiled = compile_rules(spark.createDataFrame([(1, rule)], "rule_id bigint, text string"),
                             opts)
    fields = fields or {"doctext": F.col("doctext")}
    columns = columns or docs.columns
    return match(docs, fields, compiled, carry=columns).select(*columns)


def _filter_patents(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    docs = patent_documents(scan_corpus(spark, table_path(data_dir, "patents")))
    return filter_by_rule(docs, rule, columns=PATENT_COLUMNS)


def match_term(spark: SparkSession, data_dir: str, word: str = "membrane") -> DataFrame:
    """Patent rows containing a whole word, case-insensitive, no stemming."""
    return _filter_patents(spark, data_dir, word)


def match_all(spark: SparkSession, data_dir: str, rule: str = "drinking water") -> DataFrame:
    """Patent rows containing all words of a rule, anywhere, any order."""
    return _filter_patents(spark, data_dir, rule)


def match_any(spark: SparkSession, data_dir: str,
              rule: str = "(turbine) | (geothermal) | (biogas plant)") -> DataFrame:
    """Patent rows containing at least one alternative."""
    return _filter_patents(spark, data_dir, rule)


def match_near(spark: SparkSession, data_dir: str,
               rule: str = "membrane NEAR/3 filtration") -> DataFrame:
    """Patent rows where two words occur within n positions, either order."""
    return _filter_patents(spark, data_dir, rule)


def match_prefix(spark: SparkSession, data_dir: str, rule: str = "desalinat*") -> DataFrame:
    """Patent rows with a word or whole blend token starting with a literal."""
    return _filter_patents(spark, data_dir, rule)


def match_suffix_infix(spark: SparkSession, data_dir: str,
                       rule: str = "(*filtration) | (*salinat*)") -> DataFrame:
    """Patent rows with a word ending with, or containing, a literal (6 letters at least)."""
    return _filter_patents(spark, data_dir, rule)


def match_nested(spark: SparkSession, data_dir: str,
                 rule: str = "((solar) | (photovoltaic)) NEAR/2 ((cell*) | (panel))"
                 ) -> DataFrame:
    """Patent rows satisfying a nested rule with OR groups under NEAR."""
    return _filter_patents(spark, data_dir, rule)


FIELD_RULES = ("@title (water)", "@abstract (water)", "@doctext (water)", "@claims (water)",
               "@@relaxed @claims (water)")


def match_field(spark: SparkSession, data_dir: str, rules=FIELD_RULES) -> DataFrame:
    """One row per (rule, matching patent row) for rules scoped to title, abstract or both.

    All rules are matched in one pass over per-field tokens; a rule naming an unknown field
    is rejected unless ``@@relaxed`` lets it fall back to the whole match text.
    """
    docs = patent_documents(scan_corpus(spark, table_path(data_dir, "patents")))
    opts = MatchOptions(fields=("title", "abstract", "doctext"))
    table = spark.createDataFrame(list(enumerate(rules, start=1)), "rule_id bigint, text string")
    compiled = compile_rules(table, opts)
    fields = {"title": F.col("title"), "abstract": F.col("abstract"),
              "doctext": F.col("doctext")}
    hits = match(docs, fields, compiled, carry=PATENT_COLUMNS)
    named = hits.join(F.broadcast(table.withColumnRenamed("text", "rule")), "rule_id")
    return named.select("rule", *PATENT_COLUMNS)
