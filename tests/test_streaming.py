"""Streaming tagging and running totals: multi-batch, restart and replay."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from goaltag.plans.catalogue import load_catalogue
from goaltag.plans.tagging import PreparedRules, document_hits, patent_documents, tag
from goaltag.sources.corpus import scan_corpus, table_path
from goaltag.streaming.jobs import count_stream, rule_counts, tag_stream
from goaltag.streaming.tagging import batch_totals, write_batch


def _split_corpus(spark, src_dir, folder, parts=4):
    """Write the patents as ``parts`` files; returns their paths in file-name order."""
    staging = os.path.join(folder, "staging")
    (scan_corpus(spark, table_path(src_dir, "patents"))
     .repartition(parts).write.parquet(staging))
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [os.path.join(staging, f) for f in files]


def _rules(spark, data_dir):
    return PreparedRules.from_catalogue(load_catalogue(spark, data_dir))


def test_stream_tagging_equals_batch_tagging(spark, odd_dir, scratch):
    files = _split_corpus(spark, odd_dir, scratch)
    watched = os.path.join(scratch, "in")
    os.makedirs(watched)
    for f in files:
        shutil.copy(f, watched)
    rules = _rules(spark, odd_dir)
    out = tag_stream(spark, watched, rules, os.path.join(scratch, "out"),
                     os.path.join(scratch, "ckpt"))
    batch = tag(patent_documents(scan_corpus(spark, table_path(odd_dir, "patents"))), rules)
    assert out.exceptAll(batch).count() == 0
    assert batch.exceptAll(out).count() == 0
    assert len([d for d in os.listdir(os.path.join(scratch, "out"))
                if d.startswith("batch=")]) == len(files)


def test_running_totals_survive_restart(spark, small_dir, scratch):
    files = _split_corpus(spark, small_dir, scratch)
    watched = os.path.join(scratch, "in")
    os.makedirs(watched)
    rules = _rules(spark, small_dir)
    run = (spark, watched, rules, os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt"), rule_counts,
           "rule_id bigint, hits bigint")
    for f in files[:2]:
        shutil.copy(f, watched)
    count_stream(*run)
    for f in files[2:]:
        shutil.copy(f, watched)
    got = {r[0]: r[1] for r in count_stream(*run).collect()}
    docs = patent_documents(scan_corpus(spark, table_path(small_dir, "patents")))
    want = {r[0]: r[1] for r in rule_counts(document_hits(docs, rules)).collect()}
    assert got == want and want


def test_replayed_batch_does_not_double_count(spark, scratch):
    out, schema = os.path.join(scratch, "counts"), "k string, n bigint"
    assert batch_totals(spark, out, schema).count() == 0
    for batch, rows in ((0, [("a", 1), ("b", 2)]), (1, [("a", 5), (None, 1)]), (1, [("a", 5), (None, 1)])):
        write_batch(spark.createDataFrame(rows, schema), out, batch)
    assert {tuple(r) for r in batch_totals(spark, out, schema).collect()} == {("a", 6), ("b", 2), (None, 1)}
