"""Reports over a small invented corpus, with the expected rows written by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from goaltag.plans import catalogue, report, tagging
from goaltag.sources.corpus import LABELLED_SCHEMA, PATENT_SCHEMA
from goaltag.streaming import jobs

# Invented rules: (goal, section, lines).
RULES = [(6, "6.1", ["water", "membrane W/2 filter"]), (6, "6.10", ["sewage"]), (7, "7.1", ["solar", "water AND turbine"])]
# Invented patents.
PATENTS = [("XA-1-A", "Water pump", None, 2000), ("xa-1-A", "Water turbine", "solar", 2000),
           ("XB-2-A", "Gear", "shaft", 2000), ("XB-3-A", "Sewage", "solar", None),
           ("XC-4-A", None, None, 2001)]
# Invented labelled texts.
LABELLED = [(1, "clean water", 6, 3, 0, 1.0), (2, "solar water", 7, 3, 0, 1.0), (3, "gears", 6, 1, 0, 1.0)]

SIX, SEVEN = "Clean Water and Sanitation", "Affordable and Clean Energy"
EXPECTED = {
    report.distinct_patents_by_goal: {(SIX, 3, 3, 3), (SEVEN, 3, 2, 2)},
    report.hits_by_section: {("6, 6.1", 2, 2), ("6, 6.10", 1, 1), ("7, 7.1", 3, 2)},
    report.goal_hits_by_year: {(2000, SIX, 2), (2000, SEVEN, 2), (None, SIX, 1), (None, SEVEN, 1)},
    report.goal_hits_by_authority: {("XA", SIX, 2), ("XA", SEVEN, 2), ("XB", SIX, 1), ("XB", SEVEN, 1)},
    report.tagged_share_by_year: {(2000, 3, 2, 2 / 3), (None, 1, 1, 1.0), (2001, 1, 0, 0.0)},
    report.tagged_share_by_authority: {("XA", 2, 2, 1.0), ("XB", 2, 1, 0.5), ("XC", 1, 0, 0.0)},
    report.goal_pair_cooccurrence: {(6, 7, 2)},
    report.goals_per_patent_histogram: {(1, 1), (2, 2)},
    report.rule_precision_by_section: {(6, "6.1", 2, 2, 1, 0.5, 0.5), (6, "6.10", 2, 0, 0, None, 0.0),
                                       (7, "7.1", 1, 1, 1, 1.0, 1.0)},
    tagging.untagged_patents: {PATENTS[2], PATENTS[4]},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    files = []
    for goal in (6, 7):
        definitions = "".join(
            f"<aqd:query-definition><aqd:subquery-identifier>{section}</aqd:subquery-identifier>"
            + "".join(f"<aqd:query-line>{line}</aqd:query-line>" for line in lines) + "</aqd:query-definition>"
            for number, section, lines in RULES if number == goal)
        files.append((f"query_SDG{goal}.xml", '<aqd:query xmlns:aqd="http://aurora-network.global/queries/namespace/">'
                      f"{definitions}</aqd:query>"))
    for name, rows, schema in (("rule_files", files, "file_name string, xml string"),
                               ("patents", PATENTS, PATENT_SCHEMA), ("labelled_texts", LABELLED, LABELLED_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report(spark, folder, query):
    rows = [tuple(r) for r in query(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == EXPECTED[query]


def test_goal_trend_has_no_gaps(spark, folder):
    rows = [tuple(r) for r in report.goal_trend_share(spark, folder).collect()]
    assert len(rows) == 2 * 17
    assert {r for r in rows if r[2]} == {(2000, SIX, 2, 2, 1.0), (2000, SEVEN, 1, 2, 0.5),
                                         (None, SIX, 1, 1, 1.0), (None, SEVEN, 1, 1, 1.0)}


def test_inspecting_a_tagged_table(spark):
    tagged = spark.createDataFrame([("A", True, False, "[6, 6.1; 6, 6.1; 99, x]")],
                                   "publication_number string, title_available boolean, "
                                   "abstract_available boolean, sdg string")
    found = sorted(tuple(r)[4:] for r in report.inspect_tagged(tagged).collect())
    assert found == [("6, 6.1", "6", SIX), ("6, 6.1", "6", SIX), ("99, x", "99", None)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_chosen_output_is_read_by_the_next_job_and_never_replaced(spark, folder, scratch):
    tagged = tagging.tag_patent_corpus(spark, folder, f"{scratch}/tagged")
    assert _rows(tagged) == [("XA-1-A", True, False, "[6, 6.1]"), ("XB-3-A", True, True, "[6, 6.10; 7, 7.1]"),
                             ("xa-1-A", True, True, "[6, 6.1; 7, 7.1; 7, 7.1]")]
    assert report.inspect_tagged(spark.read.parquet(f"{scratch}/tagged")).count() == 6
    with pytest.raises(AnalysisException):
        tagging.tag_patent_corpus(spark, folder, f"{scratch}/tagged")


@pytest.mark.parametrize("job, expected", [
    (jobs.stream_goal_hits, [(SEVEN, 3), (SIX, 3)]),
    (jobs.stream_goal_hits_by_year, [(2000, SEVEN, 2), (2000, SIX, 2), (None, SEVEN, 1), (None, SIX, 1)]),
], ids=["by goal", "by year"])
def test_stream_job_continues_where_it_stopped(spark, folder, scratch, job, expected):
    assert _rows(job(spark, folder, f"{scratch}/work")) == expected
    assert _rows(job(spark, folder, f"{scratch}/work")) == expected


def test_lists_of_matches(spark, folder):
    assert _rows(tagging.hits_by_rule(spark, folder)) == [
        (1, "6, 6.1", ["XA-1-A", "xa-1-A"], 2), (3, "6, 6.10", ["XB-3-A"], 1),
        (4, "7, 7.1", ["XB-3-A", "xa-1-A"], 2), (5, "7, 7.1", ["xa-1-A"], 1)]
    assert _rows(tagging.export_goal_documents(spark, folder)) == [
        ("XA-1-A", "Water pump", None, 2000, [6], "[6, 6.1]"),
        ("XB-3-A", "Sewage", "solar", None, [6, 7], "[6, 6.10; 7, 7.1]"),
        ("xa-1-A", "Water turbine", "solar", 2000, [6, 7], "[6, 6.1; 7, 7.1; 7, 7.1]")]


def test_rule_reports(spark, folder):
    assert _rows(report.rule_hit_counts(spark, folder).select("rule_id", "hits")) == [(1, 2), (2, 0), (3, 1), (4, 2), (5, 1)]
    assert {(r["rule_id"], r["term"], r["kind"]) for r in catalogue.rule_terms(spark, folder).collect()} == {
        (1, "water", "word"), (2, "membrane", "word"), (2, "filter", "word"), (3, "sewage", "word"),
        (4, "solar", "word"), (5, "water", "word"), (5, "turbine", "word")}


def test_distinct_patents_are_counted_without_copies_of_the_hits(spark, folder):
    plan = report.distinct_patents_by_goal(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
