"""Year-partition retagging and rule merges leave the table equal to a full tagging."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from goaltag.plans.catalogue import load_catalogue
from goaltag.plans.incremental import merge_new_rules, read_table, tag_years, write_partitions
from goaltag.plans.tagging import PreparedRules, patent_documents, tag
from goaltag.sources.corpus import scan_corpus, table_path
from tests.rows import patents



def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tag_new_years_and_rerun(spark, small_dir, scratch):
    catalogue = load_catalogue(spark, small_dir)
    rules = PreparedRules.from_catalogue(catalogue)
    docs = patent_documents(scan_corpus(spark, table_path(small_dir, "patents")))
    table = os.path.join(scratch, "tagged")
    tag_years(docs, rules, table, F.col("filing_year") <= 2019)
    before = read_table(spark, table).filter(F.col("filing_year") <= 2019).collect()
    new_years = (F.col("filing_year") >= 2020) | F.col("filing_year").isNull()
    tag_years(docs, rules, table, new_years)
    tag_years(docs, rules, table, new_years)
    full = tag(docs, rules, with_year=True)
    assert _same(read_table(spark, table), full)
    assert sorted(map(tuple, read_table(spark, table).filter(F.col("filing_year") <= 2019).collect())) == \
        sorted(map(tuple, before))


def test_merged_rules_can_be_merged_again(spark, small_dir, scratch):
    catalogue = load_catalogue(spark, small_dir)
    docs = patent_documents(scan_corpus(spark, table_path(small_dir, "patents")))
    table = os.path.join(scratch, "tagged")
    old = PreparedRules.from_catalogue(catalogue.filter(F.col("goal") != "7"))
    write_partitions(tag(docs, old, with_year=True), table)
    new_ids = catalogue.filter(F.col("goal") == "7")
    merge_new_rules(docs, catalogue, new_ids, table)
    full = tag(docs, PreparedRules.from_catalogue(catalogue), with_year=True).cache()
    assert _same(read_table(spark, table), full)
    merge_new_rules(docs, catalogue, new_ids, table)
    assert _same(read_table(spark, table), full)


def test_year_that_loses_its_last_match(spark, scratch):
    rules = PreparedRules.from_catalogue(spark.createDataFrame(
        [(1, "6", "6.1", "(water)")], "rule_id bigint, goal string, section string, text string"))
    table = os.path.join(scratch, "tagged")
    every = F.lit(True)
    before = patent_documents(patents(spark, [("A", "water", None, 2001), ("B", "water", None, 2002)]))
    after = patent_documents(patents(spark, [("A", "gear", None, 2001)]))
    tag_years(before, rules, table, every)
    tag_years(after, rules, table, F.col("filing_year") == 2001)
    assert [r["publication_number"] for r in read_table(spark, table).collect()] == ["B"]


def test_year_filter_reaches_the_scan(spark, scratch):
    path = os.path.join(scratch, "corpus")
    patents(spark, [("A", "water", None, 2001), ("B", "water", None, 2002)]).drop("doc_key") \
        .write.partitionBy("filing_year").parquet(path)
    plan = patent_documents(scan_corpus(spark, path)).filter("filing_year = 2001")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(filing_year" in plan
