"""Review aids for tagging results: the words around each hit.

For every (patent row, rule) hit, the matcher tells which spans of words satisfied the rule;
the first of them is shown with the words around it. Anchors are gathered per row before the
single join back to the corpus, so each row's words are cut once however many rules hit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.operators.match import match
from goaltag.plans.tagging import load_inputs


def snippets(docs: DataFrame, rules, width: int = 5, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_key, carry..., rule_id, tags, term, snippet`` for every hit of ``rules`` in ``docs``.

    ``snippet`` holds up to ``width`` words either side of the first words that satisfied
    the rule, with the matched words in square brackets; ``term`` is those words.
    """
    compiled = rules.compiled
    first = match(docs, {"doctext": F.col("doctext")}, compiled, with_spans=True).select(
        "doc_key", "rule_id", F.array_min("spans").alias("at"))
    per_doc = first.groupBy("doc_key").agg(
        F.collect_list(F.struct("rule_id", "at")).alias("anchors"))
    words = T.words(T.strip_html(F.col("doctext")))
    joined = (docs.select("doc_key", *carry, words.alias("words"))
              .join(per_doc, "doc_key")
              .select("doc_key", *carry, "words", F.inline("anchors")))
    start, end = F.col("at.start"), F.col("at.end")
    lo = F.greatest(start - width, F.lit(0))
    hi = F.least(end + width, F.size("words") - 1)
    window = F.slice("words", lo + 1, hi - lo + 1)
    marked = F.transform(window, lambda w, i: F.when(
        (i + lo >= start) & (i + lo <= end), F.concat(F.lit("["), w, F.lit("]"))).otherwise(w))
    term = F.array_join(F.slice("words", start + 1, end - start + 1), " ")
    out = joined.select("doc_key", *carry, "rule_id", term.alias("term"),
                        F.array_join(marked, " ").alias("snippet"))
    return out.join(F.broadcast(rules.tags.select("rule_id", "tags")), "rule_id")


def hit_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patent hit: publication number, year, rule, tag, matched words and snippet."""
    docs, rules = load_inputs(spark, data_dir)
    found = snippets(docs, rules, carry=["publication_number", "filing_year"])
    return found.select("publication_number", "filing_year", "rule_id", "tags", "term", "snippet")
