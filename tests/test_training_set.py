"""Training data from several sources and from citations, on invented rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from goaltag.plans import training_set
from tests.rows import folder_of

LABELLED = [(1, "Clean <b>water</b>!", 6, 3, 1, 0.5), (2, "clean WATER", 6, 1, 0, 1.0), (3, "clean water", 7, 0, 2, 1.0),
            (4, "water", 6, 2, 0, 1.0), (5, "target 6", 6, 1, 1, 0.0), (6, " ?! ", 6, 5, 0, 1.0)]


def test_sources_are_merged(spark, scratch):
    data = folder_of(spark, f"{scratch}/data", {6: ["water OR Pump*", "water AND tap"], 7: ["solar"]}, [], LABELLED)
    rows = training_set.build_goal_training_set(spark, data).collect()
    assert {(r["words"], r["goal"]): (r["sources"], r["labels_positive"], r["labels_negative"]) for r in rows} == {
        ("clean water", 6): (["labelled"], 4, 1), ("clean water", 7): (["labelled"], 0, 2),
        ("water", 6): (["labelled", "vocabulary"], 2, 0), ("tap", 6): (["vocabulary"], 0, 0),
        ("solar", 7): (["vocabulary"], 0, 0), ("target 6", 6): (["description", "labelled"], 1, 1),
        ("target 7", 7): (["description"], 0, 0)}
    assert len(rows) == 7 and {r["split"] for r in rows} == {"train"}  # too few to hold any out
    assert {r["text"] for r in rows if r["goal"] == 6 and r["words"] == "clean water"} <= {"Clean <b>water</b>!", "clean WATER"}


def test_split(spark):
    for n in (1, 9, 10, 100, 12345):
        texts = spark.range(n).select(F.concat(F.lit("text "), "id").alias("words"))
        split = {r["words"]: r["split"] for r in training_set.with_split(texts).collect()}
        assert len(split) == n and split == {r["words"]: r["split"] for r in training_set.with_split(texts.repartition(3)).collect()}
        sizes = Counter(split.values())
        assert (sizes["validation"], sizes["test"]) == ((n + 1) // 10, n // 10)


def test_family(spark):
    numbers = {"XA-12-B1": 12, "xa-0012-A ": 12, "-7-": 7, "XA-12": None, "XA--B": None, "XA-1x-B": None, "X-1-2-3": 1, "": None,
               "XA-1234567890123456789-B": None, "XA-123456789012345678-B": 123456789012345678}
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", training_set.family(F.col("n"))).collect()
    assert dict(map(tuple, rows)) == numbers


def test_seeds_grow_along_citations(spark):
    seeds = spark.createDataFrame([(6, 1), (6, 2), (6, 1), (7, 9)], "goal int, serial long")
    citations = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (3, 2), (3, 2), (2, 4), (5, 4), (9, 9)], "citing long, cited long")
    classified = spark.createDataFrame([(6, 3), (7, 4), (6, 5), (6, 3)], "goal int, serial long")
    found = [tuple(r) for r in training_set.grown_seeds(seeds, citations, classified).collect()]
    assert sorted(found) == [(6, 1, True, 1, True), (6, 2, True, 1, True), (6, 3, False, 2, True), (6, 4, False, 1, False),
                             (7, 9, True, 0, True)]
