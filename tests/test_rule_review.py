"""Rule reviews on hand-written rules and texts."""

from __future__ import annotations

from goaltag.plans import rule_review
from goaltag.plans.catalogue import extract_catalogue
from goaltag.plans.tagging import patent_documents
from tests.rows import patents

CATALOGUE = "rule_id bigint, goal string, section string, text string"


def _files(spark, *lines):
    """An invented rule file with one line per definition."""
    body = "".join(f"<q:query-definition><q:subquery-identifier>6.1</q:subquery-identifier><q:query-line>{line}</q:query-line>"
                   "</q:query-definition>" for line in lines)
    xml = f'<q:query xmlns:q="http://aurora-network.global/queries/namespace/">{body}</q:query>'
    return spark.createDataFrame([("query_SDG6.xml", xml)], "file_name string, xml string")


def _damage(spark, line, *titles):
    docs = patent_documents(patents(spark, [(f"T-{k}", title, None, 2001) for k, title in enumerate(titles)]))
    found = {r["goal"]: tuple(r)[1:] for r in rule_review.rewrite_damage(docs, extract_catalogue(_files(spark, line))).collect()}
    assert sorted(found) == list(range(1, 18)) and all(found[g] == (0, 0, 0, 0) for g in found if g != 6)
    return found[6]


def test_operators_inside_words(spark):
    # Now the rule reads 'L use' and hits the second row only.
    assert _damage(spark, '"LAND" "use"', "land use", "l use", "water") == (1, 1, 1, 1)


def test_negation(spark):
    line = '"water" AND NOT ("salt" OR "sea")\nAND NOT "ice"'
    # Now 'not' is a stop word, so all parts must match.
    assert _damage(spark, line, "water", "water salt", "water ice", "water sea ice", "salt") == (1, 1, 1, 1)


def test_part_that_cannot_be_read(spark):
    assert _damage(spark, '("water" AND NOT "salt") OR "pump"', "water", "pump", "water salt") == (2, 0, 2, 0)


def test_every_distance(spark):
    # W/5 is rejected now.
    assert _damage(spark, '"water" W/5 "pump"', "water a b c pump", "water a b c d e f pump") == (0, 1, 0, 1)


def test_typical_words_at_their_limits(spark):
    # Goal 1 has 60 texts, goal 2 has 40; 3 in 60 is the least share. 'pump' has it, too, but elsewhere half of it.
    texts = [(1, "rare Waste-Water pump" if k < 3 else "the common" if k % 2 else "") for k in range(60)]
    texts += [(2, "common pump" if k < 1 else "two twice twice" if k < 2 else "plain") for k in range(40)]
    found = rule_review.typical_words(spark.createDataFrame(texts, "goal int, text string")).collect()
    assert {tuple(r)[:4] for r in found} == {(1, "rare", 3, 0), (1, "waste-water", 3, 0), (1, "common", 29, 1), (2, "plain", 38, 0)}
    assert {r["word"]: (r["goal_share"], r["other_share"]) for r in found}["common"] == (29 / 60, 1 / 40)
    one_goal = rule_review.typical_words(spark.createDataFrame([(1, "solo")] * 3, "goal int, text string")).collect()
    assert [tuple(r) for r in one_goal] == [(1, "solo", 3, 0, 1.0, 0.0)]


def test_words_that_rules_know(spark):
    words = spark.createDataFrame([(g, w) for g in (1, 2) for w in ("water", "pumping", "microfiltration", "sun")], "goal int, word string")
    rules = spark.createDataFrame([(1, "1", "1.1", "(water | pump*)"), (2, "2", "2.1", "(*filtration)"), (3, "2", "2.1", "W/5 sun")], CATALOGUE)
    left = {tuple(r) for r in rule_review.unknown_to_rules(words, rules).collect()}
    assert left == {(1, "microfiltration"), (1, "sun"), (2, "water"), (2, "pumping"), (2, "sun")}
