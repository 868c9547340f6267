"""Rule, catalogue and text jobs over small invented tables, with the expected rows written by hand."""

from __future__ import annotations

import pytest

from goaltag.plans import catalogue, corpus, report, tagging
from tests.rows import folder_of

# Invented rules by goal; they are numbered 1 to 5.
RULES = {6: ["water", "water W/1 filter", "filt*"], 7: ["solar", "water"]}
# Invented patents.
PATENTS = [("XA-1", "Water filter", None, 2000), ("XA-1", "Water pump filter", "R&D <b>solar</b>", 2000),
           ("XB-2", "The gear", None, 2001)]
# Invented labelled texts.
LABELLED = [(1, "clean water", 6, 3, 0, 1.0), (2, "solar", 7, 3, 0, 1.0), (3, "gear", 6, 3, 0, 1.0)]
# Invented probe phrases.
PHRASES = [(1, "WATER"), (2, None), (3, "gear")]
# Invented lines: one with every rewrite fault, an empty one, and one that cannot be read.
DAMAGED = {1: ["LANDfill AND NOT sea OR lake W/15 shore", " ", "(water"]}

WORDS = [("XA-1", 0, "water"), ("XA-1", 1, "filter"), ("XA-1", 0, "water"), ("XA-1", 1, "pump"), ("XA-1", 2, "filter"),
         ("XA-1", 3, "r"), ("XA-1", 4, "d"), ("XA-1", 5, "solar"), ("XB-2", 0, "the"), ("XB-2", 1, "gear")]
EXPECTED = {
    report.near_window_sweep: [(2, 1, 1), (2, 2, 2), (2, 3, 2), (2, 6, 2)],
    report.rule_overlap: [(1, 2, 1, 0.5), (1, 3, 2, 1.0), (1, 4, 1, 0.5), (1, 5, 2, 1.0), (2, 3, 1, 0.5), (2, 5, 1, 0.5),
                          (3, 4, 1, 0.5), (3, 5, 2, 1.0), (4, 5, 1, 0.5)],
    report.top_rules_per_goal: [("6", 1, 1, 2), ("6", 2, 3, 2), ("6", 3, 2, 1), ("7", 1, 5, 2), ("7", 2, 4, 1)],
    report.expand_wildcards: [("filt*", "filter", 2)],
    report.term_document_frequency: [("water", 2), ("filter", 2), ("solar", 1)],
    report.rule_precision_on_labels: [(6, 2, 1, 1, 1.0, 0.5), (7, 1, 2, 1, 0.5, 1.0),
                                      *((g, 0, 0, 0, None, None) for g in range(1, 18) if g not in (6, 7))],
    report.sample_hits_for_review: [("6", "XA-1"), ("7", "XA-1")],
    report.approx_distinct_patents_by_goal: [("Clean Water and Sanitation", 1), ("Affordable and Clean Energy", 1)],
    tagging.probe_phrases: [(1, 1, "6, 6.1"), (1, 5, "7, 7.1"), (2, None, None), (3, None, None)],
    corpus.tokenize: WORDS,
    corpus.remove_stopwords: [w for w in WORDS if w[2] != "the"],
    corpus.blend_tokens: [*((n, at, at, word) for n, at, word in WORDS), ("XA-1", 3, 4, "r&d")],
    catalogue.ingest_rule_catalogue: [(k, f"@@relaxed @doctext {text}", tags) for k, text, tags in (
        (1, "(water)", "6, 6.1"), (2, "(water NEAR/1 filter)", "6, 6.1"), (3, "(filt*)", "6, 6.1"), (4, "(solar)", "7, 7.1"),
        (5, "(water)", "7, 7.1"))],
}


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = folder_of(spark, str(tmp_path_factory.mktemp("jobs")), RULES, PATENTS, LABELLED)
    spark.createDataFrame(PHRASES, "phrase_id long, phrase string").coalesce(1).write.parquet(f"{path}/phrases.parquet")
    # Invented web pages.
    spark.createDataFrame([(1, "u", "<p>one</p>"), (2, "u", None)], "page_id long, url string, html string").coalesce(
        1).write.parquet(f"{path}/pages.parquet")
    return path


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, folder, job):
    assert _sorted(job(spark, folder).collect()) == _sorted(EXPECTED[job])


def test_stored_rules_are_replaced_and_previewed(spark, folder, capsys):
    for _ in range(2):
        assert catalogue.ingest_rule_catalogue(spark, folder).count() == 5
        assert "stored rules: 5" in capsys.readouterr().out


def test_markup_is_removed(spark, folder):
    assert [(r[0], r[1].split()) for r in corpus.strip_html(spark, folder).collect()] == [("XA-1", ["R&D", "solar"])]
    assert {r[0]: r[1] and r[1].strip() for r in corpus.strip_html_pages(spark, folder).collect()} == {1: "one", 2: None}


def test_damaged_catalogue(spark, scratch):
    path = folder_of(spark, f"{scratch}/damaged", DAMAGED, PATENTS)
    assert _sorted(catalogue.rule_quirk_report(spark, path).collect()) == [(1, q, 1) for q in ("Q1", "Q3", "Q4", "Q5")]
    lines = catalogue.rule_file_lines(spark, path).orderBy("def_pos").select("raw", "kept").collect()
    assert [tuple(r) for r in lines] == [(DAMAGED[1][0], True), ("", False), (DAMAGED[1][2], True)]
    stats = {r[0]: tuple(r)[1:] for r in catalogue.catalogue_stats(spark, path).collect()}
    assert stats == {g: (3, 3, 2, 1, 1, 1) if g == 1 else (0,) * 6 for g in range(1, 18)}
    rejected = {r["rule_id"] for r in catalogue.rule_nodes(spark, path).filter("error IS NOT NULL").collect()}
    assert rejected == {r["rule_id"] for r in catalogue.validate_rules(spark, path).collect()} and len(rejected) == 1
