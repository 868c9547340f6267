"""Invented patents and rules for tests, as DataFrames or as a data folder."""

from __future__ import annotations

from goaltag.sources.corpus import LABELLED_SCHEMA, PATENT_SCHEMA


def patents(spark, rows):
    """Patent rows with the row key that a file scan gives."""
    keyed = [((0, place), *row) for place, row in enumerate(rows)]
    return spark.createDataFrame(keyed, f"doc_key struct<file: bigint, row: bigint>, {PATENT_SCHEMA}")


def folder_of(spark, path, rules, rows, labelled=()):
    """A data folder with one invented rule file per goal, a line per definition, and the given patents."""
    files = [(f"query_SDG{goal}.xml", '<q:query xmlns:q="http://aurora-network.global/queries/namespace/">' + "".join(
        f"<q:query-definition><q:subquery-identifier>{goal}.1</q:subquery-identifier><q:query-description>Target {goal}"
        f"</q:query-description><q:query-line>{line}</q:query-line></q:query-definition>" for line in lines) + "</q:query>")
        for goal, lines in rules.items()]
    for name, table in (("rule_files", spark.createDataFrame(files, "file_name string, xml string")),
                        ("patents", spark.createDataFrame(list(rows), PATENT_SCHEMA)),
                        ("labelled_texts", spark.createDataFrame(list(labelled), LABELLED_SCHEMA))):
        table.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path
