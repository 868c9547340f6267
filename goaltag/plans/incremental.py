"""Keep a year-partitioned tagged table current without re-tagging it from scratch.

The table has the tagged columns plus ``filing_year`` and is partitioned by ``filing_year``
(null years in Hive's default partition). Both jobs rewrite whole year partitions with
dynamic partition overwrite, which stages the new files and swaps in only the partitions the
write produced at job commit: other years are not touched, and a job stopped midway leaves
the table as it was.

* ``tag_years`` tags the corpus rows of chosen years and replaces exactly those partitions.
* ``merge_new_rules`` adds the effect of new rules. Only they are matched against the whole corpus,
  and the years they hit are tagged anew, so it can be repeated at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.plans.tagging import TAGGED_COLUMNS, PreparedRules, document_hits, tag
from goaltag.streaming.tagging import path_exists

YEAR = "filing_year"
TABLE_COLUMNS = (*TAGGED_COLUMNS, YEAR)
TABLE_SCHEMA = ("publication_number string, title_available boolean, "
                "abstract_available boolean, sdg string, filing_year int")


def write_partitions(rows: DataFrame, table: str) -> None:
    """Replace the year partitions present in ``rows``; other partitions stay as they are."""
    (rows.select(*TABLE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(YEAR).parquet(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The tagged table; ``filing_year`` comes from the partition folders."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*TABLE_COLUMNS).filter("sdg IS NOT NULL")


def tag_years(docs: DataFrame, rules: PreparedRules, table: str, years: Column) -> None:
    """Tag the rows of ``docs`` whose year satisfies ``years`` and replace those partitions.

    ``years`` is a condition on ``filing_year``; on a year-partitioned corpus it prunes the
    scan to the chosen folders.
    """
    spark = docs.sparkSession
    tagged = tag(docs.filter(years), rules, with_year=True)
    # A year without tagged rows writes no file, so Spark would keep its old partition. One
    # empty row per processed year replaces it; ``read_table`` leaves such rows out.
    processed = docs.filter(years).select(YEAR)
    if path_exists(spark, table):
        processed = processed.unionByName(spark.read.schema(TABLE_SCHEMA).parquet(table).filter(years).select(YEAR))
    empty = processed.distinct().select(*[
        F.col(YEAR) if c == YEAR else F.lit(None).alias(c) for c in TABLE_COLUMNS])
    write_partitions(tagged.unionByName(empty), table)


def merge_new_rules(docs: DataFrame, catalogue: DataFrame, new_rule_ids: DataFrame, table: str) -> None:
    """Fold the effect of the rules in ``new_rule_ids`` into the tagged ``table``.

    ``docs`` are the corpus rows (``patent_documents``), ``catalogue`` holds every rule, old
    and new. Years that no new rule hits stay as they are.
    """
    new = catalogue.join(new_rule_ids.select("rule_id").distinct(), "rule_id", "left_semi")
    hit = document_hits(docs, PreparedRules.from_catalogue(new), [YEAR]).select(YEAR).distinct().collect()  # a row a year
    if hit:
        years = [r[YEAR] for r in hit if r[YEAR] is not None]
        chosen = F.coalesce(F.col(YEAR).isin(years), F.lit(len(years) < len(hit)))
        tag_years(docs, PreparedRules.from_catalogue(catalogue), table, chosen)
