"""Row keys of a scanned corpus."""

from __future__ import annotations

import os

from goaltag.plans.tagging import PreparedRules, document_hits, patent_documents
from goaltag.sources.corpus import scan_corpus, with_row_key
from tests.rows import patents


def test_row_key_does_not_depend_on_the_splits(spark, scratch):
    path = os.path.join(scratch, "corpus.parquet")
    rows = patents(spark, [(f"P-{k}", "x" * 50, None, 2000) for k in range(2000)]).drop("doc_key")
    rows.coalesce(1).write.option("parquet.block.size", 1024).parquet(path)
    keys = []
    for size in ("1g", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            scanned = with_row_key(scan_corpus(spark, path))
            keys.append({r["publication_number"]: r["doc_key"] for r in scanned.collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert keys[0] == keys[1] and len(set(keys[0].values())) == 2000


def test_matching_reads_the_text_once(spark, scratch):
    path = os.path.join(scratch, "patents.parquet")
    patents(spark, [("A", "clean water", None, 2001)]).drop("doc_key").write.parquet(path)
    rules = PreparedRules.from_catalogue(spark.createDataFrame(
        [(1, "6", "6.1", "((clean) | (pure)) NEAR/2 ((water) | (air))")],
        "rule_id bigint, goal string, section string, text string"))
    hits = document_hits(patent_documents(scan_corpus(spark, path)), rules)
    assert hits.count() == 1
    assert "patents.parquet" not in hits._jdf.queryExecution().toString()  # only the stored term hits


def test_near_with_thousands_of_occurrences(spark):
    rules = PreparedRules.from_catalogue(spark.createDataFrame(
        [(1, "6", "6.1", "(clean) NEAR/3 (water)")], "rule_id bigint, goal string, section string, text string"))
    apart = "clean " * 20000 + "gear pump shaft valve " + "water " * 20000
    docs = patent_documents(patents(spark, [("A", apart, None, 2001), ("B", apart + "clean", None, 2001)]))
    assert [r[0] for r in document_hits(docs, rules, ["publication_number"])
            .select("publication_number").collect()] == ["B"]
