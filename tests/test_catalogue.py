"""Rule files to catalogue: XML extraction, the literal rewrite and OR grouping."""

from __future__ import annotations

import pytest
from goaltag.plans.catalogue import bulk_lines, extract_catalogue, stored_rules

# An invented rule file: nested and flat lines, an empty and a whitespace-only line, a
# definition without dc:identifier and an escaped ampersand.
RULE_FILE = """<aqd:query xmlns:aqd="http://aurora-network.global/queries/namespace/"
           xmlns:dc="http://dublincore.org/documents/dcmi-namespace/">
  <aqd:query-definition>
    <dc:identifier>https://example.org/sdg/1.10</dc:identifier>
    <aqd:subquery-identifier>ignored</aqd:subquery-identifier>
    <aqd:query-lines>
      <aqd:query-line field="ignored">("poverty") W/3 ("life" OR "child*")</aqd:query-line>
      <aqd:query-line/>
      <aqd:query-line>"poverty line*"</aqd:query-line>
    </aqd:query-lines>
  </aqd:query-definition>
  <!-- a comment -->
  <aqd:query-definition>
    <aqd:subquery-identifier>1.a</aqd:subquery-identifier>
    <aqd:query-line>"R&amp;D" AND "aid"</aqd:query-line>
    <aqd:query-line> </aqd:query-line>
  </aqd:query-definition>
  <aqd:query-definition>
    <dc:identifier></dc:identifier>
    <aqd:query-line>"orphan"</aqd:query-line>
  </aqd:query-definition>
</aqd:query>"""


def test_extract_catalogue(spark):
    files = spark.createDataFrame([("query_SDG1.xml", RULE_FILE),
                                   ("query_SDG10.xml", RULE_FILE.replace("aqd:", "q:")
                                    .replace("xmlns:aqd", "xmlns:q"))],
                                  "file_name string, xml string")
    rows = [tuple(r) for r in extract_catalogue(files)
            .select("rule_id", "goal", "section", "text").orderBy("rule_id").collect()]
    expected = [("1", "1.10", "(poverty) NEAR/3 ((life) | (child*))"),
                ("1", "1.10", "(poverty line*)"),
                ("1", "1.a", "(R&D aid)")]
    assert rows == [(i + 1, *r) for i, r in enumerate(expected)] + [
        (i + 4, "10", *r[1:]) for i, r in enumerate(expected)]


def test_lines_in_file_order_whatever_the_wrappers_and_namespaces(spark):
    # An invented file with a default namespace, two wrappers and a line of another vocabulary.
    xml = """<query xmlns="http://aurora-network.global/queries/namespace/" xmlns:o="urn:example:other"><part><query-definition>
      <subquery-identifier>2.1</subquery-identifier>
      <query-lines><query-line>one</query-line></query-lines><query-line>two</query-line>
      <o:query-line>other</o:query-line>
      <query-lines><query-line>three</query-line><query-line>four</query-line></query-lines>
    </query-definition></part></query>"""
    files = spark.createDataFrame([("query_SDG2.xml", xml)], "file_name string, xml string")
    rows = extract_catalogue(files).orderBy("rule_id").select("section", "text").collect()
    assert [tuple(r) for r in rows] == [("2.1", f"({t})") for t in ("one", "two", "three", "four")]


def test_elements_are_known_by_namespace(spark):
    # An invented file with two prefixes for the query vocabulary and elements of the same name from another one.
    xml = """<a:query xmlns:a="http://aurora-network.global/queries/namespace/" xmlns:b="http://aurora-network.global/queries/namespace/"
      xmlns:dc="http://dublincore.org/documents/dcmi-namespace/" xmlns:o="urn:example:other">
      <a:query-definition><o:identifier>x/9.9</o:identifier><dc:identifier>x/3.1</dc:identifier>
        <a:query-line>one</a:query-line><b:query-line>two</b:query-line></a:query-definition>
      <b:query-definition><b:subquery-identifier>3.2</b:subquery-identifier><b:query-line>three</b:query-line></b:query-definition>
      <o:query-definition><o:query-line>other</o:query-line></o:query-definition></a:query>"""
    files = spark.createDataFrame([("query_SDG3.xml", xml)], "file_name string, xml string")
    rows = extract_catalogue(files).orderBy("rule_id").select("section", "text").collect()
    assert [tuple(r) for r in rows] == [("3.1", "(one)"), ("3.1", "(two)"), ("3.2", "(three)")]


# Raw line, after the literal rewrite, after grouping.
REWRITES = [
    ('"LAND use"', "L use", "(L use)"),
    ('"WORLD bank"', "W|LD bank", "(W) | (LD bank)"),
    ('"clean water"', "clean water", "(clean water)"),
    ("x AND NOT y", "x NOT y", "(x NOT y)"),
    ("x W/5 y", "x W/5 y", "(x W/5 y)"),
    ("x W/15 y", "x NEAR/15 y", "(x NEAR/15 y)"),
    ("x AND y OR z", "x y | z", "(x y) | (z)"),
    ("(x) AND (y) OR z", "(x) (y) | z", "(x) (y) | (z)"),
    ("(x y OR (z OR w))", "(x y | (z | w))", "(x y | ((z) | (w)))"),
    ("(  x  )", "( x )", "( x )"),
    ("a\nOR b ", "a | b", "(a) | (b)"),
]


def test_stored_rules_and_bulk_lines(spark):
    cat = spark.createDataFrame([(1, "6", "6.1", "(clean water)")],
                                "rule_id bigint, goal string, section string, text string")
    stored = stored_rules(cat).first()
    assert stored["query"] == "@@relaxed @doctext (clean water)"
    assert stored["tags"] == "6, 6.1"
    line = bulk_lines(stored_rules(cat)).first()["line"]
    assert line == ('{"insert":{"table":"pq_sdg_queries_en","doc":{"query":'
                    '"@@relaxed @doctext (clean water)","tags":"6, 6.1"}}}')
