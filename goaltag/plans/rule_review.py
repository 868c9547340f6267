"""Review the rules themselves: what their rewrite damages, which words they lack, where they and the classifier differ."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.functions.rewrite import group_alternatives, translate, without_negation
from goaltag.functions.vocab import ENGLISH_STOP_WORDS
from goaltag.operators.match import expand_wildcards
from goaltag.operators.rules import rule_terms
from goaltag.plans.catalogue import extract_catalogue, load_catalogue
from goaltag.plans.classifier import predict, train
from goaltag.plans.tagging import PreparedRules, document_hits, load_documents, load_inputs
from goaltag.session import run_dir
from goaltag.sources.corpus import LABELLED_SCHEMA, read_table, table_path
from goaltag.sources.rule_files import read_rule_files

#: When a word is typical of a goal: texts with it, their percentage, and how much larger that is than elsewhere.
LEAST_TEXTS, LEAST_PERCENT, TIMES_OTHERS = 3, 5, 4


def _goals(spark: SparkSession) -> DataFrame:
    return spark.range(1, 18).select(F.col("id").cast("int").alias("goal"))


def rewrite_damage(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per goal: hits of the rules as they are and as repaired, and the pairs that only one of them has.

    ``catalogue`` has each rule's ``raw`` line and its ``text``. A repaired line is cut at ``AND NOT``: a row
    must match the first part and none of the others. All forms are matched in one pass.
    """
    parts = catalogue.select("rule_id", "goal", "section", "text", without_negation(F.col("raw")).alias("parts"))
    path = run_dir(docs.sparkSession, "rule-parts")
    forms = (parts.select("rule_id", "goal", "section", F.lit(0).alias("form"), "text")
             .unionByName(parts.select("rule_id", "goal", "section", F.posexplode("parts"))
                          .select("rule_id", "goal", "section", (F.col("pos") + 1).alias("form"),
                                  group_alternatives(translate(F.col("col"), repaired=True)).alias("text"))))
    forms.write.parquet(path)
    forms = docs.sparkSession.read.parquet(path)
    width = (forms.agg(F.max("form")).first()[0] or 0) + 1  # one id per rule and form
    rules = PreparedRules.from_catalogue(forms.withColumn("rule_id", F.col("rule_id") * width + F.col("form")))

    form, rule = F.col("rule_id") % width, F.expr(f"rule_id div {width}")
    broken = rules.compiled.rejected.filter(form > 0).select(rule.alias("rule"), F.lit(True).alias("broken")).distinct()
    hits = (document_hits(docs, rules).select("doc_key", "goal", rule.alias("rule"), form.alias("form"))
            .groupBy("doc_key", "goal", "rule")
            .agg(F.bool_or(F.col("form") == 0).alias("now"),
                 (F.bool_or(F.col("form") == 1) & ~F.bool_or(F.col("form") > 1)).alias("matches"))
            .join(F.broadcast(broken), "rule", "left")  # grows with the rules only
            .withColumn("repaired", F.col("matches") & F.col("broken").isNull()))
    counted = hits.groupBy(F.col("goal").cast("int").alias("goal")).agg(
        F.count_if("now").alias("hits_now"), F.count_if("repaired").alias("hits_repaired"),
        F.count_if(F.col("now") & ~F.col("repaired")).alias("false_hits"),
        F.count_if(F.col("repaired") & ~F.col("now")).alias("missed_hits"))
    return _goals(docs.sparkSession).join(counted, "goal", "left").fillna(0)


def typical_words(texts: DataFrame) -> DataFrame:
    """``goal, word, goal_texts, other_texts, goal_share, other_share`` of the words typical of a goal's ``text``.

    A compound such as ``waste-water`` is one word. A word counts once a text.
    """
    chunks = F.regexp_extract_all(F.lower(T.strip_html(F.col("text"))), F.lit(T.CHUNK_PATTERN), 0)
    words = (texts.select("goal", F.explode(F.array_distinct(chunks)).alias("word"))
             .filter(F.col("word").rlike(T.WORD_PATTERN) & ~F.col("word").isin(*ENGLISH_STOP_WORDS)))
    labelled = texts.groupBy("goal").agg(F.count(F.lit(1)).alias("own"))
    n_texts = F.sum("own").over(Window.partitionBy())  # one row per goal
    sizes = labelled.withColumn("others", n_texts - F.col("own"))
    counts = words.groupBy("goal", "word").agg(F.count(F.lit(1)).alias("goal_texts"))
    all_texts = F.sum("goal_texts").over(Window.partitionBy("word"))  # one row per goal and word
    found = (counts.withColumn("other_texts", all_texts - F.col("goal_texts")).join(F.broadcast(sizes), "goal")
             .filter((F.col("goal_texts") >= LEAST_TEXTS) & (100 * F.col("goal_texts") >= LEAST_PERCENT * F.col("own"))
                     & (F.col("goal_texts") * F.col("others") >= TIMES_OTHERS * F.col("other_texts") * F.col("own"))))
    return found.select("goal", "word", "goal_texts", "other_texts", (F.col("goal_texts") / F.col("own")).alias("goal_share"),
                        F.when(F.col("others") > 0, F.col("other_texts") / F.col("others")).otherwise(0.0).alias("other_share"))


def unknown_to_rules(words: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The rows of ``words`` (goal, word, ...) that no term of the goal's rules equals or matches."""
    terms = (rule_terms(catalogue).join(catalogue.select("rule_id", F.col("goal").cast("int").alias("goal")), "rule_id")
             .select(F.lit("word").alias("field"), "kind", F.regexp_replace("term", r"^\*|\*$", "").alias("value"), "goal").distinct())
    known = terms.filter("kind = 'word'").select("goal", F.col("value").alias("word"))
    matched = expand_wildcards(words.select(F.lit("word").alias("field"), F.col("word").alias("token")).distinct(), terms)
    return words.join(known.unionByName(matched.select("goal", F.col("token").alias("word"))), ["goal", "word"], "left_anti")


# ---- jobs over a data folder: (spark, data_dir) -> DataFrame -------------------------------


def measure_rewrite_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal: hits that the known faults of the rewrite add or lose."""
    files = read_rule_files(spark, table_path(data_dir, "rule_files"))
    return rewrite_damage(load_documents(spark, data_dir), extract_catalogue(files))


def suggest_rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typical of a goal's labelled texts that none of its rules knows."""
    words = typical_words(read_table(spark, data_dir, "labelled_texts", LABELLED_SCHEMA))
    return unknown_to_rules(words, load_catalogue(spark, data_dir))


def compare_rules_with_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How many patent rows have each pair of a goal from the rules and one from the classifier.

    A row with several rule goals counts under each; one without counts under null. Rows
    without text are left out. ``model_path`` names a trained model; without it, one is trained.
    """
    docs, rules = load_inputs(spark, data_dir)
    model = PipelineModel.load(model_path) if model_path else train(read_table(spark, data_dir, "labelled_texts", LABELLED_SCHEMA))
    plain = docs.select("doc_key", T.strip_html(F.col("doctext")).alias("plain")).filter(F.length("plain") > 0)
    predicted = predict(model, plain, F.col("plain")).select("doc_key", "predicted_goal")
    tagged = document_hits(docs, rules).select("doc_key", F.col("goal").cast("int").alias("rule_goal")).distinct()
    return predicted.join(tagged, "doc_key", "left").groupBy("rule_goal", "predicted_goal").agg(F.count(F.lit(1)).alias("n_rows"))
