"""Find the rules that can go without any patent losing a goal, and write the catalogue without them.

Patent rows are reduced to the sets of a goal's rules that match them, with the number of rows that
have each set. What is left of the work reads only these sets, of which there are far fewer than rows.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goaltag.plans.catalogue import load_catalogue, write_catalogue
from goaltag.plans.tagging import PreparedRules, document_hits, load_documents
from goaltag.session import run_dir


def _places(values: Collection[int]) -> Column:
    return F.lit(np.array(sorted(values), np.int32))  # one literal, however long


def redundant_places(sets: DataFrame, places: Collection[int]) -> set[int]:
    """The rules, by their ``places`` in the order of judgement, that are redundant.

    ``sets`` has one row per set of rules (``members``, an array of places) that match a row together.
    A rule is redundant if each of its sets has another member that was not found redundant before.
    Members that come later have not been judged, so only the sets in which a rule is the last count.
    Each pass over the sets settles every rule whose earlier neighbours are settled, not one rule after
    another. The driver holds the places only, which grow with the catalogue.
    """
    kept, redundant, waiting = set(), set(), set(places)
    while waiting:
        left = F.array_except("members", _places(redundant))
        unsafe = sets.filter(~F.arrays_overlap("members", _places(kept))).select(left.alias("members"))
        last = (unsafe.groupBy(F.array_max("members").alias("place"))
                .agg(F.bool_or(F.size("members") == 1).alias("alone")).collect())
        redundant |= waiting - {r["place"] for r in last}
        kept |= {r["place"] for r in last if r["alone"]}
        waiting -= kept | redundant
    return redundant


def judge_rules(hits: DataFrame) -> DataFrame:
    """``rule_id, hits, redundant, sole_rows`` of every rule in ``hits`` (doc_key, goal, rule_id).

    The rules of a goal are judged by rising number of hits, equal numbers by falling ``rule_id``.
    ``sole_rows`` counts the rows that no other remaining rule of the goal matches.
    """
    spark = hits.sparkSession
    path = run_dir(spark, "rule-hits")
    hits.select("doc_key", "goal", "rule_id").write.parquet(path)
    hits = spark.read.parquet(path)
    order = F.row_number().over(Window.orderBy("hits", F.desc("rule_id")))  # one row per rule
    rules = hits.groupBy("rule_id").agg(F.count(F.lit(1)).alias("hits")).withColumn("place", order).cache()

    path = run_dir(spark, "rule-sets")
    (hits.join(F.broadcast(rules.select("rule_id", "place")), "rule_id")
     .groupBy("doc_key", "goal").agg(F.array_sort(F.collect_list("place")).alias("members"))
     .groupBy("members").agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    sets = spark.read.parquet(path)

    redundant = _places(redundant_places(sets, [r["place"] for r in rules.select("place").collect()]))
    left = sets.select(F.array_except("members", redundant).alias("members"), "n").filter(F.size("members") == 1)
    sole = left.groupBy(F.col("members")[0].alias("place")).agg(F.sum("n").alias("sole_rows"))
    return (rules.join(F.broadcast(sole), "place", "left")
            .select("rule_id", "hits", F.array_contains(redundant, F.col("place")).alias("redundant"),
                    F.coalesce("sole_rows", F.lit(0)).alias("sole_rows")))


def prune_rule_catalogue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every rule with hits and whether it can go; the catalogue without those that can is written.

    ``output`` names the new folder for the smaller catalogue. Rules without hits stay in it: they may
    match patents still to come.
    """
    full = run_dir(spark, "catalogue")
    catalogue = load_catalogue(spark, data_dir, full)
    rules = PreparedRules.from_catalogue(catalogue)
    judged = judge_rules(document_hits(load_documents(spark, data_dir), rules)).cache()
    gone = judged.filter("redundant").select("rule_id")
    write_catalogue(spark.read.parquet(full).join(F.broadcast(gone), "rule_id", "left_anti"),
                    output or run_dir(spark, "smaller-catalogue"))
    return judged.join(F.broadcast(catalogue.select("rule_id", "goal", "section")), "rule_id").select(
        "rule_id", "goal", "section", "hits", "redundant", "sole_rows")
