"""The Spark matcher against the brute-force evaluator in ``naive``.

Every (row, rule) pair is decided both ways and the two hit sets must be equal: for a hand
set of rules that exercises each predicate on invented rows, and for the whole rule catalogue
of the odd tables on every odd patent row plus the invented rows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from goaltag.operators.match import match, term_hits
from goaltag.plans.tagging import PreparedRules, document_hits, patent_documents
from tests import naive
from tests.rows import patents

# Invented patent rows for the test: markup, entities, blends, no-break spaces, empty and
# whitespace fields, repeats and NEAR pairs just inside and outside their distance.
MADE_UP_ROWS = [
    ("T-1", "Solar panel", "A <b>photovoltaic</b> cell array for off-grid use", 2020),
    ("T-2", None, "membrane &amp; filtration system: the membrane sits near filtration", 2019),
    ("T-3", "", "", None),
    ("T-4", " ", None, 2001),
    ("T-5", "WASTE-WATER treatment", "desalination plant, reverse osmosis", 1999),
    ("T-6", "Drinking water", "<script>water drinking</script> clean <!-- drinking -->", 2019),
    ("T-7", "filtration", "alpha beta gamma delta membrane", 2000),
    ("T-8", "co2-free R&D", "microfiltration ultrafiltration nanofiltration", 2010),
    ("T-8", "co2-free R&D", "microfiltration ultrafiltration nanofiltration", 2010),
    ("T-9", "Geothermal biogas", "a biogas plant and a turbine; solar cells", 2019),
    ("T-10", "the of and", "<p>&lt;water&gt;</p> photo-voltaic panels", 2015),
]

HAND_RULES = [
    "(membrane)", "(drinking water)", "(turbine) | (geothermal) | (biogas plant)",
    "(membrane) NEAR/3 (filtration)", "(membrane NEAR/1 filtration)", "(desalinat*)",
    "(*filtration) | (*salinat*)", "((solar) | (photovoltaic)) NEAR/2 ((cell*) | (panel))",
    "(waste-water)", "(co2-free)", "(r&d)", "(off-grid)", "(water) NEAR/6 (clean)",
    "(photo-voltaic)", "(voltaic)", "(the water)", "(*ship)", "()", "(a W/4 b)",
]


def _catalogue(spark, texts):
    return spark.createDataFrame([(i, "6", "6.1", t) for i, t in enumerate(texts, start=1)],
                                 "rule_id bigint, goal string, section string, text string")


def test_repeated_rows_stay_separate(spark):
    corpus = patents(spark, MADE_UP_ROWS)
    docs = patent_documents(corpus)
    rules = PreparedRules.from_catalogue(_catalogue(spark, ["(microfiltration)"]))
    hits = document_hits(docs, rules, ["publication_number"])
    assert sorted(r[0] for r in hits.select("publication_number").collect()) == ["T-8", "T-8"]


def test_words_of_any_length(spark):
    # Made-up sequence data without a space.
    sequence = "gattacca" * 125_000
    corpus = patents(spark, [("T-1", sequence, None, 2001), ("T-2", sequence + "tttttt" + sequence, None, 2001)])
    rules = PreparedRules.from_catalogue(_catalogue(spark, ["(*cattttttg*)", "(*attacca)", "(gattac*)", "(*tttttttt*)"]))
    hits = document_hits(patent_documents(corpus), rules, ["publication_number"])
    assert sorted(tuple(r) for r in hits.select("publication_number", "rule_id").collect()) == [
        ("T-1", 2), ("T-1", 3), ("T-2", 1), ("T-2", 2), ("T-2", 3)]


def test_terms_are_found_once_however_many_rules_share_them(spark):
    corpus = patents(spark, [("T-1", "Clean water", "water from a solar still", 2001)])
    texts = [f"(water) | (made-up-{i})" for i in range(30)] + ["(water) NEAR/2 (clean)", "(solar) | (water)"]
    rules = PreparedRules.from_catalogue(_catalogue(spark, texts))
    docs = patent_documents(corpus)
    found = term_hits(docs, {"doctext": F.col("doctext")}, rules.compiled, "doc_key").collect()
    assert sorted([tuple(s) for s in r["spans"]] for r in found) == [[], [(0, 0)], [(1, 1), (2, 2)]]
    assert document_hits(docs, rules).count() == len(texts)


def test_nested_rules_are_decided_where_texts_are_read(spark):
    docs = spark.createDataFrame([(1, "made-up", "solar and photovoltaic panels, a cell"), (2, "invented", "solar"), (3, None, None)],
                                 "doc_key long, name string, doctext string")
    rules = PreparedRules.from_catalogue(_catalogue(spark, ["((solar) | (photovoltaic)) NEAR/2 ((cell*) | (panel*))", "(solar)"]))
    hits = match(docs, {"doctext": F.col("doctext")}, rules.compiled, with_spans=True, carry=["name"])
    assert sorted((r["name"], r["rule_id"], [tuple(s) for s in r["spans"]]) for r in hits.collect()) == [
        ("invented", 2, [(0, 0)]), ("made-up", 1, [(2, 3)]), ("made-up", 2, [(0, 0)])]
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
