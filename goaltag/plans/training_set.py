"""Assemble training data for the goal classifier: texts from three sources, and patents found through citations."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.operators.rules import rule_terms
from goaltag.plans.catalogue import load_catalogue
from goaltag.plans.classifier import predict, train
from goaltag.plans.tagging import document_hits, load_inputs
from goaltag.session import run_dir
from goaltag.sources.corpus import LABELLED_SCHEMA, read_table, table_path
from goaltag.sources.rule_files import read_rule_files, rule_descriptions

#: Of each ten texts, in the order of their hashes, the ninth is for validation and the tenth for the test.
TENTH = 10
#: Texts are numbered in this many ranges of hashes at a time (a power of two).
HASH_RANGES = 4096


def with_split(texts: DataFrame) -> DataFrame:
    """``words, split`` of distinct ``words``: 'train', 'validation' or 'test'.

    Texts are dealt by the order of their hashes, so the same texts are always split alike, no part is
    empty from ten texts on, and most texts are for training however few there are. Each range of hashes
    is numbered on its own; only the sizes of the ranges come together in one task.
    """
    share = F.shiftrightunsigned("hash", 64 - (HASH_RANGES.bit_length() - 1))
    hashed = texts.withColumn("hash", F.xxhash64("words")).withColumn("range", share)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hashed.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("hash", "words")) + F.col("offset")
    return hashed.join(F.broadcast(offsets), "range").withColumn("place", place % TENTH).select(
        "words", F.when(F.col("place") == TENTH - 1, "validation").when(F.col("place") == 0, "test").otherwise("train").alias("split"))


def training_set(texts: DataFrame) -> DataFrame:
    """One row per goal and text of ``texts`` (text, goal, source, labels_positive, labels_negative).

    Texts with the same ``words`` are one text and go to the same ``split``, whatever their goals and
    sources, so nothing learned is tested. Texts without words are left out.
    """
    path = run_dir(texts.sparkSession, "training-texts")
    (texts.withColumn("words", F.array_join(T.words(T.strip_html(F.col("text"))), " ")).filter("words <> ''")
     .groupBy("words", "goal")
     .agg(F.min("text").alias("text"), F.array_sort(F.collect_set("source")).alias("sources"),
          F.sum("labels_positive").cast("long").alias("labels_positive"),
          F.sum("labels_negative").cast("long").alias("labels_negative")).write.parquet(path))
    rows = texts.sparkSession.read.parquet(path)
    return rows.join(with_split(rows.select("words").distinct()), "words")


def family(publication_number: Column) -> Column:
    """The serial number that the publications of one invention share, or null: 12 in ``XA-12-B1``."""
    return F.regexp_extract(publication_number, r"\A[^-]*-([0-9]{1,18})-", 1).try_cast("long")


def grown_seeds(seeds: DataFrame, citations: DataFrame, classified: DataFrame) -> DataFrame:
    """The ``seeds`` (goal, serial) and all that cite them or are cited by them.

    ``citations`` (citing, cited) links serials, and ``classified`` (goal, serial) says to which goals a
    classifier gives them. ``seed_links`` counts the seeds of the goal that a row cites or is cited by. A
    seed belongs to its goal, any other row if it is classified so. Repeated rows change nothing.
    """
    both = F.explode(F.array(F.struct(F.col("citing").alias("serial"), F.col("cited").alias("other")),
                             F.struct(F.col("cited").alias("serial"), F.col("citing").alias("other"))))
    links = citations.filter("citing <> cited").select(both.alias("link")).select("link.*").distinct()
    seeds = seeds.distinct()
    near = (links.join(seeds.withColumnRenamed("serial", "other"), "other")
            .groupBy("goal", "serial").agg(F.count(F.lit(1)).alias("seed_links")))
    return (seeds.withColumn("seed", F.lit(True)).join(near, ["goal", "serial"], "full")
            .join(classified.distinct().withColumn("classified", F.lit(True)), ["goal", "serial"], "left")
            .select("goal", "serial", F.coalesce("seed", F.lit(False)).alias("seed"),
                    F.coalesce("seed_links", F.lit(0)).alias("seed_links"),
                    F.coalesce("seed", "classified", F.lit(False)).alias("belongs")))


# ---- jobs over a data folder: (spark, data_dir) -> DataFrame -------------------------------


def build_goal_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled texts, descriptions of the goals' rules and single words of the rules, split for training."""
    catalogue = load_catalogue(spark, data_dir)
    labelled = read_table(spark, data_dir, "labelled_texts", LABELLED_SCHEMA).select(
        "text", "goal", F.lit("labelled").alias("source"), "labels_positive", "labels_negative")
    unlabelled = [F.lit(0).alias("labels_positive"), F.lit(0).alias("labels_negative")]
    described = rule_descriptions(read_rule_files(spark, table_path(data_dir, "rule_files"))).select(
        F.col("description").alias("text"), F.col("goal").cast("int"), F.lit("description").alias("source"), *unlabelled)
    vocabulary = (rule_terms(catalogue).filter("kind = 'word'").join(F.broadcast(catalogue.select("rule_id", "goal")), "rule_id")
                  .select(F.col("term").alias("text"), F.col("goal").cast("int"), F.lit("vocabulary").alias("source"), *unlabelled))
    return training_set(labelled.unionByName(described).unionByName(vocabulary)).select(
        "words", "goal", "text", "sources", "labels_positive", "labels_negative", "split")


def expand_goal_seeds(spark: SparkSession, data_dir: str, citations: DataFrame, model_path: str | None = None) -> DataFrame:
    """Each goal's patents by keyword, and those next to them in ``citations`` (citing, cited serials).

    ``model_path`` names a trained classifier; without it, one is trained on the labelled texts.
    """
    docs, rules = load_inputs(spark, data_dir)
    docs = docs.withColumn("serial", family(F.col("publication_number")))
    seeds = document_hits(docs, rules, ["serial"]).filter("serial IS NOT NULL").select(F.col("goal").cast("int"), "serial")
    model = PipelineModel.load(model_path) if model_path else train(read_table(spark, data_dir, "labelled_texts", LABELLED_SCHEMA))
    plain = docs.select("serial", T.strip_html(F.col("doctext")).alias("plain")).filter("serial IS NOT NULL AND plain <> ''")
    classified = predict(model, plain, F.col("plain")).select(F.col("predicted_goal").alias("goal"), "serial")
    return grown_seeds(seeds, citations, classified)
