"""Corpus preparation and profiling jobs: markup removal, tokens, duplicates, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.operators import tokens as tok
from goaltag.sources.corpus import PAGE_SCHEMA, read_table, scan_corpus, table_path


# Expected-result SQL over a ``patents`` view: what the profiling jobs below return.
DUPLICATE_PUBLICATIONS_SQL = """
SELECT publication_number,
       count(*) AS n_rows,
       count(DISTINCT (title, abstract, filing_year)) AS versions
FROM patents
GROUP BY publication_number
HAVING count(*) >= 2
"""

CORPUS_QUALITY_BY_YEAR_SQL = """
SELECT filing_year,
       count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(length(title), 0) = 0) AS no_title,
       count(*) FILTER (WHERE coalesce(length(abstract), 0) = 0) AS no_abstract,
       count(*) FILTER (WHERE coalesce(length(title), 0) = 0
                          AND coalesce(length(abstract), 0) = 0) AS no_text,
       count(*) FILTER (WHERE coalesce(regexp_matches(abstract, '<[\\p{L}/!]'), false))
           AS markup,
       count(*) - count(DISTINCT (publication_number, title, abstract)) AS repeats
FROM patents
GROUP BY filing_year
"""


def fingerprint(*cols) -> F.Column:
    """A 128-bit fingerprint of a row's values (two 64-bit hashes; nulls hash alike)."""
    body = F.to_json(F.struct(*cols))
    return F.struct(F.xxhash64(body).alias("h1"), F.xxhash64(F.concat(body, F.lit("#")))
                    .alias("h2"))


def _patents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_corpus(spark, table_path(data_dir, "patents"))


def _match_text(df: DataFrame):
    return T.match_text(F.col("title"), F.col("abstract"))


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstracts without markup, one row per patent row with an abstract."""
    return (_patents(spark, data_dir).filter(F.col("abstract").isNotNull())
            .select("publication_number", T.strip_html(F.col("abstract")).alias("text")))


def strip_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of raw web pages; null html gives null text."""
    pages = read_table(spark, data_dir, "pages", PAGE_SCHEMA)
    return pages.select("page_id", T.strip_html(F.col("html")).alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case words with positions of each patent row's match text."""
    df = _patents(spark, data_dir)
    return tok.tokenize(df, "publication_number", _match_text(df))


def blend_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words plus whole hyphen, plus and ampersand compounds with the span they cover."""
    df = _patents(spark, data_dir)
    return tok.blend_tokens(df, "publication_number", _match_text(df))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens without English stop words, positions unchanged."""
    return tok.remove_stopwords(tokenize(spark, data_dir))


def duplicate_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication numbers on two or more rows, with row count and distinct versions.

    Each version is reduced to a 128-bit fingerprint before counting (nulls hash alike), so
    the distinct count never holds whole texts.
    """
    df = _patents(spark, data_dir)
    return (df.groupBy("publication_number")
            .agg(F.count("*").alias("n_rows"),
                 F.countDistinct(fingerprint("title", "abstract", "filing_year")).alias("versions"))
            .filter(F.col("n_rows") >= 2))


def corpus_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing year: rows, missing fields, markup and exact repeats."""
    df = _patents(spark, data_dir)
    no_title = ~T.present(F.col("title"))
    no_abstract = ~T.present(F.col("abstract"))
    markup = F.coalesce(F.col("abstract").rlike(r"<[\p{L}/!]"), F.lit(False))
    row = fingerprint("publication_number", "title", "abstract", "filing_year")
    flags = df.select("filing_year", no_title.alias("nt"), no_abstract.alias("na"),
                      markup.alias("mk"), row.alias("row"))
    per_row = flags.groupBy("filing_year", "row").agg(
        F.count("*").alias("c"), F.first("nt").alias("nt"), F.first("na").alias("na"),
        F.first("mk").alias("mk"))
    c = F.col("c")
    return per_row.groupBy("filing_year").agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(F.col("nt"), c).otherwise(0)).alias("no_title"),
        F.sum(F.when(F.col("na"), c).otherwise(0)).alias("no_abstract"),
        F.sum(F.when(F.col("nt") & F.col("na"), c).otherwise(0)).alias("no_text"),
        F.sum(F.when(F.col("mk"), c).otherwise(0)).alias("markup"),
        (F.sum(c) - F.count("*")).alias("repeats"))
