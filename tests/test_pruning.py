"""Rules that can go, compared with judging one rule after another."""

from __future__ import annotations

import random

from goaltag.plans import pruning
from goaltag.plans.catalogue import CATALOGUE_SCHEMA
from tests.rows import folder_of

HITS = "doc_key long, goal string, rule_id long"


def _one_by_one(hits):
    rows, goals = {}, {}
    for doc, goal, rule in hits:
        rows.setdefault(rule, set()).add(doc)
        goals[rule] = goal
    gone = set()

    def others(rule):
        return set().union(*(rows[r] for r in rows if r != rule and goals[r] == goals[rule] and r not in gone))

    for rule in sorted(rows, key=lambda r: (len(rows[r]), -r)):
        if rows[rule] <= others(rule):
            gone.add(rule)
    return {(r, len(rows[r]), r in gone, len(rows[r] - others(r))) for r in rows}


def test_judgements_equal_one_by_one(spark):
    draw = random.Random(5)
    # Rule r has goal r % 3. Few rows and many rules give long chains of decisions and many ties.
    hits = sorted({(draw.randrange(40), str(rule % 3), rule) for rule in range(60) for _ in range(draw.randrange(1, 9))})
    hits += [(k, "9", rule) for k in range(12) for rule in (100 + k, 101 + k)]  # each rule meets the next one
    found = [tuple(r) for r in pruning.judge_rules(spark.createDataFrame(hits, HITS)).collect()]
    assert len(found) == len(set(found)) and set(found) == _one_by_one(hits)


def test_no_hits(spark):
    assert pruning.judge_rules(spark.createDataFrame([], HITS)).collect() == []


def test_smaller_catalogue(spark, scratch):
    data = folder_of(spark, f"{scratch}/data", {6: ["water", "water pump", "gear"], 7: ["pump"]},
                     [("T-1", "Water pump", None, 2001), ("T-1", "Water pump", None, 2001), ("T-2", "Water", None, None)])
    found = {tuple(r) for r in pruning.prune_rule_catalogue(spark, data, f"{scratch}/rules").collect()}
    assert found == {(1, "6", "6.1", 3, False, 3), (2, "6", "6.1", 2, True, 0), (4, "7", "7.1", 2, False, 2)}
    left = spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{scratch}/rules")
    assert {r["rule_id"] for r in left.collect()} == {1, 3, 4}
