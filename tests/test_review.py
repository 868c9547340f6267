"""Hit snippets: the first matched occurrence, bracketed, with the words around it."""

from __future__ import annotations

from goaltag.plans.review import hit_snippets, snippets
from goaltag.plans.tagging import PreparedRules, patent_documents
from tests.rows import folder_of, patents

# Invented rows for the test.
ROWS = [("S-1", "Solar power", "one two three four five six membrane filtration seven eight "
         "nine ten eleven twelve", 2020),
        ("S-2", None, "<b>Membrane</b> units", 2021),
        ("S-3", "Gearbox", "shaft", 2021),
        ("S-4", None, "a lone membrane first, then far on a membrane near filtration here", 2021)]
RULES = [(1, "6", "6.1", "(membrane) NEAR/2 (filtration)"), (2, "6", "6.2", "(membrane)"),
         (3, "7", "7.1", "(waste-water)")]


def test_snippets(spark):
    docs = patent_documents(patents(spark, ROWS))
    rules = PreparedRules.from_catalogue(spark.createDataFrame(
        RULES, "rule_id bigint, goal string, section string, text string"))
    got = {(r["rule_id"], r["term"], r["snippet"]) for r in snippets(docs, rules, width=2)
           .select("rule_id", "term", "snippet").collect()}
    assert got == {
        (1, "membrane filtration", "five six [membrane] [filtration] seven eight"),
        (1, "membrane near filtration", "on a [membrane] [near] [filtration] here"),
        (2, "membrane", "a lone [membrane] first then"),
        (2, "membrane", "five six [membrane] filtration seven"),
        (2, "membrane", "[membrane] units"),
    }


def test_hits_are_not_joined_back_to_the_corpus(spark, scratch):
    data = folder_of(spark, f"{scratch}/data", {6: ["membrane"]}, ROWS + ROWS[1:2])
    found = hit_snippets(spark, data)
    assert sorted(tuple(r)[:2] + (r["snippet"],) for r in found.filter("publication_number = 'S-2'").collect()) == [
        ("S-2", 2021, "[membrane] units")] * 2
    # The texts are joined to their hits, the tags to the rules, and nothing else.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
