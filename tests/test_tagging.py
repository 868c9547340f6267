"""Matching edge cases, the tagged output and the goal report on invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goaltag.operators.rules import MatchOptions
from goaltag.plans.report import goal_report
from goaltag.plans.single_rule import filter_by_rule
from goaltag.plans.tagging import PreparedRules, patent_documents, tag
from tests.rows import patents

# (rule, document text, expected match); the texts are invented.
EDGE_CASES = [
    ("water", "<b>Water</b>", True),
    ("water", '<a href="water">pump</a>', False),
    ("pump", "pumps", False),
    ("economic", "socio-economic", True),
    ("socio-economic*", "socio economic", False),
    ("R&D", "R&amp;D", True),
    ("poverty NEAR/1 life", "poverty of life", False),
    ("poverty NEAR/2 life", "poverty of life", True),
    ("access to water", "water access", True),
    ("(the)", "the", False),
    ("child*", "child", True),
    ("*salinat*", "desalination", True),
    ("*tion", "station", False),
    ("water NEAR/3 water", "water", False),
    ("poverty NEAR/1 (social welfare)", "social poverty x y z welfare", True),
    ("poverty NEAR/1 (social welfare)", "social poverty", False),
    ("x y | z", "z", False),
    ("x NEAR/1 y | z", "z", True),
    ("@missing water", "water", False),
    ("@@relaxed @missing water", "water", True),
]


@pytest.mark.parametrize("rule,text,expected", EDGE_CASES)
def test_edge_cases(spark, rule, text, expected):
    docs = spark.createDataFrame([(1, text)], "doc_key bigint, doctext string")
    assert (filter_by_rule(docs, rule).count() == 1) is expected


def test_a_rule_filters_texts_without_joining_them(spark):
    docs = spark.createDataFrame([(1, "water"), (1, "water"), (2, "earth")], "doc_key bigint, doctext string")
    found = filter_by_rule(docs, "water")
    assert [tuple(r) for r in found.collect()] == [(1, "water"), (1, "water")]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_hit_per_document_and_rule(spark):
    docs = spark.createDataFrame([(1, "water water water")], "doc_key bigint, doctext string")
    rules = PreparedRules.from_catalogue(spark.createDataFrame(
        [(1, "6", "6.1", "(water)")], "rule_id bigint, goal string, section string, text string"))
    tagged = tag(patent_documents(patents(spark, [("X", "water water", None, 2000)])), rules)
    assert [r["sdg"] for r in tagged.collect()] == ["[6, 6.1]"]


# Invented corpus rows with the expected flags and tags (None: no output row).
END_TO_END = [
    (("X-1", "Poverty lines", "Clean water", 2019), (True, True, "[1, 1.1; 1, 1.1; 6, 6.1]")),
    (("X-2", None, "clean water", 2019), (False, True, "[6, 6.1]")),
    (("X-2", "poverty", "", 2020), (True, False, "[1, 1.1]")),
    (("X-3", "Keeping clean", "Water filter", 2020), (True, True, "[6, 6.1]")),
    (("X-4", " ", "poverty", 2020), (True, True, "[1, 1.1]")),
    (("X-5", "Gearbox", "A shaft", 2020), None),
    (("X-6", None, None, 2020), None),
]
RULES = [(1, "1", "1.1", "(poverty)"), (2, "1", "1.1", "(poverty line*)"),
         (3, "6", "6.1", "(clean) NEAR/1 (water)")]
CATALOGUE_SCHEMA = "rule_id bigint, goal string, section string, text string"


def test_end_to_end_tags_and_report(spark):
    corpus = patents(spark, [r for r, _ in END_TO_END])
    rules = PreparedRules.from_catalogue(spark.createDataFrame(RULES, CATALOGUE_SCHEMA))
    tagged = tag(patent_documents(corpus), rules).cache()
    got = sorted(tuple(r) for r in tagged.collect())
    want = sorted((row[0], *out) for row, out in END_TO_END if out is not None)
    assert got == want
    report = [tuple(r) for r in goal_report(tagged).collect()]
    assert report == [("No Poverty", 4), ("Clean Water and Sanitation", 3)]


def test_report_ignores_unknown_goals_and_handles_tight_tags(spark):
    tagged = spark.createDataFrame(
        [("A", True, True, "[6,6.1]"), ("B", True, True, "[99, 99.1; 6, 6.2]")],
        "publication_number string, title_available boolean, abstract_available boolean, "
        "sdg string")
    assert [tuple(r) for r in goal_report(tagged).collect()] == [
        ("Clean Water and Sanitation", 2)]


def test_empty_inputs(spark):
    empty_corpus = patents(spark, [])
    rules = PreparedRules.from_catalogue(spark.createDataFrame(RULES, CATALOGUE_SCHEMA))
    assert tag(patent_documents(empty_corpus), rules).count() == 0
    corpus = patents(spark, [r for r, _ in END_TO_END])
    no_rules = PreparedRules.from_catalogue(spark.createDataFrame([], CATALOGUE_SCHEMA))
    assert tag(patent_documents(corpus), no_rules).count() == 0


def test_field_scoped_rules(spark):
    docs = patent_documents(patents(spark, [("A", "water pump", "gear", 2000), ("B", "gear", "water pump", 2000)]))
    fields = {"title": F.col("title"), "abstract": F.col("abstract"),
              "doctext": F.col("doctext")}
    opts = MatchOptions(fields=("title", "abstract", "doctext"))
    got = {r[0] for r in filter_by_rule(docs, "@title (water)", opts, fields)
           .select("publication_number").collect()}
    assert got == {"A"}
