"""Find the patents that were first to use word pairs which later patents took up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.functions.vocab import ENGLISH_STOP_WORDS
from goaltag.plans.tagging import document_hits, load_inputs
from goaltag.session import run_dir


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbours in an array of words, neither of them a stop word."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda first, second: F.when(
        ~first.isin(*ENGLISH_STOP_WORDS) & ~second.isin(*ENGLISH_STOP_WORDS), F.concat_ws(" ", first, second)))
    return F.array_compact(F.array_distinct(pairs))


def pioneers(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``publication_number, filing_year, new_pairs, reuses`` of the ``chosen`` publication numbers.

    ``docs`` (publication_number, filing_year, doctext) is the whole corpus. The rows of a number are one
    publication, as old as its oldest row; without any year it takes no part. A pair is new in the first
    year that has it, for all its publications of that year; what the first year of the corpus has was
    known before. ``reuses`` counts the publications of later years with a new pair, for each pair.
    """
    spark = docs.sparkSession
    years = (docs.groupBy("publication_number").agg(F.min("filing_year").alias("filing_year"))
             .filter("filing_year IS NOT NULL"))
    path = run_dir(spark, "word-pairs")
    (docs.select("publication_number", T.words(T.strip_html(F.col("doctext"))).alias("words"))
     .select("publication_number", F.explode(word_pairs(F.col("words"))).alias("pair"))
     .join(years, "publication_number").distinct().write.parquet(path))
    uses = spark.read.parquet(path)

    start = docs.agg(F.min("filing_year")).first()[0]
    by_year = uses.groupBy("pair", "filing_year").agg(F.count(F.lit(1)).alias("n"))
    new = (by_year.groupBy("pair")
           .agg(F.min("filing_year").alias("filing_year"), (F.sum("n") - F.min_by("n", "filing_year")).alias("later"))
           .filter(F.col("filing_year") > F.lit(start).cast("int")))
    chosen = years.join(chosen.select("publication_number").distinct(), "publication_number", "left_semi")
    found = (uses.join(chosen.select("publication_number"), "publication_number", "left_semi")
             .join(new, ["pair", "filing_year"])
             .groupBy("publication_number").agg(F.count(F.lit(1)).alias("new_pairs"), F.sum("later").alias("reuses")))
    return chosen.join(found, "publication_number", "left").fillna(0, ["new_pairs", "reuses"])


def find_pioneering_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagged publications with the word pairs they introduced and how often others took them up."""
    docs, rules = load_inputs(spark, data_dir)
    return pioneers(docs, document_hits(docs, rules, ["publication_number"]))
