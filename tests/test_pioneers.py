"""New word pairs of invented patents, with the expected rows written by hand."""

from __future__ import annotations

from goaltag.plans import pioneers
from tests.rows import folder_of, patents

ROWS = [("A", "old pump", None, 1990),                     # the first year: known before
        ("B", "Old Pump solar cell", None, 2000), ("B", "solar cell", "solar cell", 2005), ("B", None, None, None),
        ("C", "SOLAR <b>cell</b>", "wind and water", 2000),  # same year as B; 'and' parts its neighbours
        ("D", "solar cell", None, 2001), ("E", "a solar-cell", None, 2002), ("D", "solar cell", None, 2001),
        ("F", "solar cell", None, None), ("G", None, "", 2003), ("E ", "wind", None, 2003)]


def test_new_pairs(spark):
    docs = patents(spark, ROWS).selectExpr("*", "concat_ws(' | ', title, abstract) AS doctext")
    found = {tuple(r) for r in pioneers.pioneers(docs, docs).collect()}
    # D and E take up 'solar cell'. Never taken up: 'pump solar' and 'cell solar' of B, 'cell wind' of C.
    assert found == {("A", 1990, 0, 0), ("B", 2000, 3, 2), ("C", 2000, 2, 2), ("D", 2001, 0, 0), ("E", 2002, 0, 0),
                     ("G", 2003, 0, 0), ("E ", 2003, 0, 0)}
    assert pioneers.pioneers(docs.limit(0), docs).collect() == []


def test_tagged_patents_only(spark, scratch):
    data = folder_of(spark, f"{scratch}/data", {7: ["solar"]}, [
        ("A", "pump", None, 1990), ("B", "solar cell", None, 2000), ("C", "cell wall", None, 2000), ("D", "solar cell wall", None, 2001)])
    assert {tuple(r) for r in pioneers.find_pioneering_patents(spark, data).collect()} == {("B", 2000, 1, 1), ("D", 2001, 0, 0)}
