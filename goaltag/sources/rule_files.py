"""Read per-goal XML rule files and emit one row per query line.

A rule file holds ``query-definition`` elements, each with an optional ``identifier`` (a URL
whose last ``/`` segment is the section), an optional ``subquery-identifier`` and
``query-line`` elements, directly or inside one ``query-lines`` wrapper. The goal is the
number in the file name.

Elements are known by the namespace they belong to, whatever prefix a file binds to it. Each file is
parsed by one call on an executor and gives rows of a declared schema, so that sections such as
``17.10`` and ``17.1`` stay the texts they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.session import ship_package

RULE_FILE_SCHEMA = "file_name string, xml string"

# The namespaces of the query vocabulary and of the metadata elements, as ElementTree writes them.
QUERY = "{http://aurora-network.global/queries/namespace/}"
METADATA = "{http://dublincore.org/documents/dcmi-namespace/}"

DEFINITION_SCHEMA = ("file_name string, def_pos int, identifier string, subquery_identifier string, "
                     "description string, lines array<string>")

LINE_COLUMNS = ("file_name", "goal", "def_pos", "line_pos", "identifier",
                "subquery_identifier", "section", "raw")


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, xml)`` from a Parquet table of files or a folder of ``*.xml`` files."""
    if path.endswith(".parquet"):
        return spark.read.schema(RULE_FILE_SCHEMA).parquet(path)
    return (spark.read.option("wholetext", True).text(path)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("xml")))


def _text(element: ElementTree.Element | None) -> str | None:
    return None if element is None else "".join(element.itertext()).strip()


def _definitions(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The definitions of each file in document order."""
    columns = [column.split()[0] for column in DEFINITION_SCHEMA.split(", ")]
    for batch in files:
        for name, xml in zip(batch["file_name"], batch["xml"]):
            try:
                root = ElementTree.fromstring(xml)
            except ElementTree.ParseError as error:
                raise ValueError(f"{name} is not well-formed XML: {error}") from error
            yield pd.DataFrame([
                (name, place, _text(node.find(f"{METADATA}identifier")), _text(node.find(f"{QUERY}subquery-identifier")),
                 _text(node.find(f"{QUERY}query-description")), [_text(line) for line in node.iter(f"{QUERY}query-line")])
                for place, node in enumerate(root.iter(f"{QUERY}query-definition"))], columns=columns)


def rule_definitions(rule_files: DataFrame) -> DataFrame:
    """One row per definition: ``file_name, goal, def_pos, identifier, subquery_identifier,
    section, description, lines`` with ``lines`` all query lines of the definition in order."""
    ship_package(rule_files.sparkSession)
    section = F.when(F.length("identifier") > 0, F.substring_index("identifier", "/", -1)).otherwise(F.col("subquery_identifier"))
    return rule_files.select("file_name", "xml").mapInPandas(_definitions, DEFINITION_SCHEMA).select(
        "file_name", F.regexp_extract("file_name", r"(\d+)", 1).alias("goal"), "def_pos", "identifier", "subquery_identifier",
        F.when(F.length(section) > 0, section).alias("section"), "description", "lines")


def rule_lines(rule_files: DataFrame) -> DataFrame:
    """One row per query-line element, kept or not (see ``LINE_COLUMNS``)."""
    return (rule_definitions(rule_files)
            .select("file_name", "goal", "def_pos", "identifier", "subquery_identifier",
                    "section", F.posexplode("lines").alias("line_pos", "raw"))
            .select(*LINE_COLUMNS)
            .withColumn("line_pos", F.col("line_pos").cast("int")))


def has_text(raw) -> F.Column:
    """A line counts when it holds a non-whitespace character."""
    return F.coalesce(raw.rlike(r"(?U)\S"), F.lit(False))


def _descriptions(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in files:
        for name, xml in zip(batch["file_name"], batch["xml"]):
            texts = ["".join(node.itertext()) for node in ElementTree.fromstring(xml).iter(f"{QUERY}query-description")]
            yield pd.DataFrame({"file_name": name, "description": texts})


def rule_descriptions(rule_files: DataFrame) -> DataFrame:
    """``goal, description``: every description in the files, as written, wherever it stands."""
    ship_package(rule_files.sparkSession)
    return rule_files.select("file_name", "xml").mapInPandas(_descriptions, "file_name string, description string").select(
        F.regexp_extract("file_name", r"(\d+)", 1).alias("goal"), "description")
