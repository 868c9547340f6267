"""Reports over tagging results: counts per goal, section, year, authority and rule.

A *hit* is one (patent row, matching rule) pair; repeated patent rows count separately and a
row can carry the same tag several times, so hit counts are not document counts. Goal names
come from a 17-row dimension joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.functions.vocab import GOAL_NAMES
from goaltag.plans.catalogue import load_catalogue, with_tags
from goaltag.plans.tagging import (PreparedRules, document_hits, load_documents, load_inputs, tag,
                                   write_tagged)
from goaltag.session import run_dir

HIT_CARRY = ["publication_number", "filing_year"]
# A whole NEAR/n operator word of a translated rule.
NEAR_OPERATOR = r"(?<![^\s()|])NEAR/\d+(?![^\s()|])"

# The publication number's text before its first dash.
AUTHORITY = "upper(trim(substring_index(publication_number, '-', 1))) AS authority"


def goal_names(spark: SparkSession) -> DataFrame:
    """The goal dimension ``sdg_no string, sdg_name string``."""
    return spark.createDataFrame(sorted(GOAL_NAMES.items(), key=lambda kv: int(kv[0])),
                                 "sdg_no string, sdg_name string")


def unpack_tags(tagged: DataFrame) -> DataFrame:
    """One row per tag of each tagged row, with ``sdg_section`` and ``sdg_no``.

    Brackets are deleted, the string is split on ``;``; ``sdg_section`` is the stripped piece
    (goal prefix kept, e.g. ``6, 6.1``) and ``sdg_no`` the stripped text before its first comma.
    """
    piece = F.explode(F.split(F.translate("sdg", "[]", ""), ";")).alias("piece")
    strip = r"(?U)^\s+|\s+$"
    return (tagged.select("*", piece)
            .withColumn("sdg_section", F.regexp_replace("piece", strip, ""))
            .withColumn("sdg_no", F.regexp_replace(F.substring_index("piece", ",", 1), strip, ""))
            .drop("piece"))


def count_by_goal(facts: DataFrame) -> DataFrame:
    """Hits per goal name, unknown goals left out, largest first then by name."""
    names = F.broadcast(goal_names(facts.sparkSession))
    return (facts.join(names, "sdg_no")
            .groupBy("sdg_name").agg(F.count("*").alias("count"))
            .orderBy(F.desc("count"), "sdg_name"))


def goal_report(tagged: DataFrame) -> DataFrame:
    """The goal report of a tagged table: ``sdg_name, count`` ordered by count."""
    return count_by_goal(unpack_tags(tagged))


def inspect_tagged(tagged: DataFrame) -> DataFrame:
    """One row per tag of a tagged table, with its section, goal number and goal name.

    Tags of unknown goals stay, without a name.
    """
    names = F.broadcast(goal_names(tagged.sparkSession))
    return (unpack_tags(tagged).join(names, "sdg_no", "left")
            .select("publication_number", "title_available", "abstract_available", "sdg",
                    "sdg_section", "sdg_no", "sdg_name"))


def all_hits(spark: SparkSession, data_dir: str, carry=HIT_CARRY) -> DataFrame:
    """``doc_key, carry..., rule_id, goal, section, tags`` for a data folder."""
    docs, rules = load_inputs(spark, data_dir)
    return document_hits(docs, rules, carry)


def _named(hits: DataFrame) -> DataFrame:
    names = F.broadcast(goal_names(hits.sparkSession))
    return hits.join(names, hits["goal"] == names["sdg_no"]).drop("sdg_no")


# ---- jobs over a data folder: (spark, data_dir) -> DataFrame -------------------------------


def report_goal_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the corpus to Parquet, read every file back and count hits per goal name."""
    docs, rules = load_inputs(spark, data_dir)
    path = run_dir(spark, "tagged")
    write_tagged(tag(docs, rules), path)
    return goal_report(spark.read.parquet(path))


def distinct_patents_by_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal name: hits, tagged patent rows and distinct publication numbers."""
    hits = _named(all_hits(spark, data_dir))
    # One row per goal and patent row first: two distinct counts at once would triple the hits.
    per_row = hits.groupBy("sdg_name", "doc_key", "publication_number").agg(F.count("*").alias("hits"))
    return per_row.groupBy("sdg_name").agg(
        F.sum("hits").alias("hits"),
        F.count("*").alias("patent_rows"),
        F.countDistinct("publication_number").alias("patents"))


def approx_distinct_patents_by_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct publication numbers per goal name estimated with HyperLogLog++ (1% rsd)."""
    hits = _named(all_hits(spark, data_dir))
    return hits.groupBy("sdg_name").agg(
        F.approx_count_distinct("publication_number", rsd=0.01).cast("double")
        .alias("patents_estimate"))


def hits_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and tagged patent rows per section tag (goal prefix kept)."""
    hits = all_hits(spark, data_dir)
    return hits.groupBy(F.col("tags").alias("sdg_section")).agg(
        F.count("*").alias("hits"), F.countDistinct("doc_key").alias("patent_rows"))


def goal_hits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per filing year (null year its own group) and goal name."""
    hits = _named(all_hits(spark, data_dir))
    return hits.groupBy("filing_year", "sdg_name").agg(F.count("*").alias("hits"))


def goal_trend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing year with tagged rows: each goal's share of them, 0 for goals without hits."""
    per_row = (all_hits(spark, data_dir, ["filing_year"]).groupBy("doc_key", "filing_year")
               .agg(F.collect_set("goal").alias("goals")))
    counted = per_row.groupBy("filing_year").agg(F.count("*").alias("tagged"), *[
        F.count_if(F.array_contains("goals", number)).alias(f"goal_{number}") for number in GOAL_NAMES])
    per_goal = F.array(*[F.struct(F.lit(name).alias("sdg_name"), F.col(f"goal_{number}").alias("goal_rows"))
                         for number, name in GOAL_NAMES.items()])
    return (counted.select("filing_year", "tagged", F.inline(per_goal))
            .select("filing_year", "sdg_name", "goal_rows", "tagged",
                    (F.col("goal_rows") / F.col("tagged")).alias("share")))


def tagged_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing year: patent rows, rows with at least one hit and their share."""
    docs, rules = load_inputs(spark, data_dir)
    tagged = document_hits(docs, rules, ["filing_year"]).select("doc_key", "filing_year") \
        .distinct()
    totals = docs.groupBy("filing_year").agg(F.count("*").alias("n_rows"))
    per_year = tagged.groupBy("filing_year").agg(F.count("*").alias("tagged"))
    return (totals.join(per_year, totals["filing_year"].eqNullSafe(per_year["filing_year"]),
                        "left")
            .select(totals["filing_year"], "n_rows",
                    F.coalesce("tagged", F.lit(0)).cast("bigint").alias("tagged"))
            .withColumn("share", F.col("tagged") / F.col("n_rows")))


def _row_goals(hits: DataFrame) -> DataFrame:
    """Distinct goal numbers per tagged patent row."""
    return hits.select("doc_key", F.col("goal").cast("int").alias("goal")).distinct()


def goal_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent rows tagged with both goals of each goal pair (at most 136 pairs per row)."""
    goals = (_row_goals(all_hits(spark, data_dir, []))
             .groupBy("doc_key").agg(F.array_sort(F.collect_set("goal")).alias("g")))
    pairs = goals.select(F.explode(F.flatten(F.transform(
        "g", lambda a: F.transform(F.filter("g", lambda b: b > a),
                                   lambda b: F.struct(a.alias("goal_a"), b.alias("goal_b"))))))
        .alias("p"))
    return pairs.groupBy("p.goal_a", "p.goal_b").agg(F.count("*").alias("n_rows"))


def goals_per_patent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tagged patent rows carry 1, 2, 3 ... distinct goals."""
    per_row = _row_goals(all_hits(spark, data_dir, [])).groupBy("doc_key") \
        .agg(F.count("*").cast("int").alias("goals"))
    return per_row.groupBy("goals").agg(F.count("*").alias("n_rows"))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue rule: hits, distinct publication numbers and whether it is rejected."""
    docs, rules = load_inputs(spark, data_dir)
    hits = document_hits(docs, rules, ["publication_number"])
    counts = hits.groupBy("rule_id").agg(F.count("*").alias("hits"),
                                         F.countDistinct("publication_number").alias("patents"))
    rejected = rules.compiled.rejected.select("rule_id", F.lit(True).alias("rejected"))
    return (rules.tags.join(counts, "rule_id", "left").join(rejected, "rule_id", "left")
            .select("rule_id", "goal", "section",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce("patents", F.lit(0)).cast("bigint").alias("patents"),
                    F.coalesce("rejected", F.lit(False)).alias("rejected")))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rules firing on the same patent rows, with shared rows and Jaccard index.

    Pairs are formed within each row's own rule list (bounded by the catalogue) and counted
    with map-side partial aggregation, so a popular pair never gathers in one task.
    """
    hits = all_hits(spark, data_dir, []).select("doc_key", "rule_id")
    per_rule = hits.groupBy("rule_id").agg(F.count("*").alias("n"))
    lists = hits.groupBy("doc_key").agg(F.array_sort(F.collect_list("rule_id")).alias("r"))
    pairs = lists.select(F.explode(F.flatten(F.transform(
        "r", lambda a: F.transform(F.filter("r", lambda b: b > a),
                                   lambda b: F.struct(a.alias("rule_a"), b.alias("rule_b"))))))
        .alias("p")).select("p.*")
    shared = pairs.groupBy("rule_a", "rule_b").agg(F.count("*").alias("shared"))
    na = per_rule.select(F.col("rule_id").alias("rule_a"), F.col("n").alias("na"))
    nb = per_rule.select(F.col("rule_id").alias("rule_b"), F.col("n").alias("nb"))
    return (shared.join(F.broadcast(na), "rule_a").join(F.broadcast(nb), "rule_b")
            .select("rule_a", "rule_b", "shared",
                    (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
                    .alias("jaccard")))


def top_rules_per_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rules with most hits in each goal, ties by smaller rule_id."""
    hits = all_hits(spark, data_dir, [])
    counts = hits.groupBy("goal", "rule_id").agg(F.count("*").alias("hits"))
    rank = F.row_number().over(Window.partitionBy("goal").orderBy(F.desc("hits"), "rule_id"))
    return (counts.withColumn("goal_rank", rank.cast("int")).filter("goal_rank <= 5")
            .select("goal", "goal_rank", "rule_id", "hits"))


def goal_hits_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per publishing authority (number prefix, trimmed, upper case) and goal name."""
    hits = _named(all_hits(spark, data_dir, ["publication_number"]))
    return hits.groupBy(F.expr(AUTHORITY), "sdg_name").agg(F.count("*").alias("hits"))


def tagged_share_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publishing authority: patent rows, rows with at least one hit and their share."""
    docs, rules = load_inputs(spark, data_dir)
    tagged = document_hits(docs, rules).select("doc_key").distinct().withColumn("hit", F.lit(1))
    return (docs.selectExpr("doc_key", AUTHORITY).join(tagged, "doc_key", "left")
            .groupBy("authority").agg(F.count("*").alias("n_rows"), F.count("hit").alias("tagged"))
            .withColumn("share", F.col("tagged") / F.col("n_rows")))


def sample_hits_for_review(spark: SparkSession, data_dir: str, per_goal: int = 25,
                           seed: int | None = None) -> DataFrame:
    """A uniform random sample of ``per_goal`` distinct publication numbers per goal.

    Each eligible (goal, number) pair gets a random key, a seeded hash of the pair, so a task
    recomputed after a lost executor gives the same keys; the seed is drawn once per call
    when not given. The smallest keys are kept first within salted sub-groups, then per goal,
    so a hot goal is ranked in parallel pieces.
    """
    import random

    seed = random.randrange(1 << 31) if seed is None else seed
    pairs = (all_hits(spark, data_dir, ["publication_number"])
             .select(F.col("goal").alias("sdg_no"), "publication_number").distinct()
             .withColumn("r", F.xxhash64(F.lit(seed), "sdg_no", "publication_number"))
             .withColumn("salt", F.pmod(F.xxhash64("publication_number"), F.lit(64))))
    first = F.row_number().over(Window.partitionBy("sdg_no", "salt").orderBy("r"))
    local = pairs.withColumn("k", first).filter(F.col("k") <= per_goal)
    final = F.row_number().over(Window.partitionBy("sdg_no").orderBy("r"))
    return (local.withColumn("k", final).filter(F.col("k") <= per_goal)
            .select("sdg_no", "publication_number"))


def near_window_sweep(spark: SparkSession, data_dir: str, ks=(1, 2, 3, 6)) -> DataFrame:
    """Hit rows of each NEAR rule when every NEAR/n in it is set to each k in ``ks``.

    All variants are matched in one pass; a variant's id packs the rule id and k.
    """
    from goaltag.plans.tagging import patent_documents
    from goaltag.sources.corpus import scan_corpus, table_path

    catalogue = load_catalogue(spark, data_dir)
    base = PreparedRules.from_catalogue(catalogue)
    accepted = catalogue.join(base.compiled.rejected, "rule_id", "left_anti") \
        .filter(F.col("text").contains("NEAR/"))
    with_k = F.regexp_replace(
        "text", NEAR_OPERATOR, F.concat(F.lit("NEAR/"), F.col("k").cast("string")))

    variants = (accepted.select("rule_id", "goal", "section", "text",
                                F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
                .withColumn("text", with_k)
                .withColumn("orig", F.col("rule_id"))
                .withColumn("rule_id", F.col("rule_id") * 100 + F.col("k")))
    rules = PreparedRules.from_catalogue(variants.select("rule_id", "goal", "section", "text"))
    docs = patent_documents(scan_corpus(spark, table_path(data_dir, "patents")))
    counts = document_hits(docs, rules).groupBy("rule_id").agg(F.count("*").alias("n_rows"))
    return (variants.select("rule_id", "orig", "k").join(counts, "rule_id", "left")
            .select(F.col("orig").alias("rule_id"), F.col("k").cast("int").alias("k"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def rule_precision_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal: labelled texts, texts its rules tag, both, precision and recall."""
    from goaltag.sources.corpus import LABELLED_SCHEMA, read_table, with_row_key

    rules = PreparedRules.from_catalogue(load_catalogue(spark, data_dir))
    texts = with_row_key(read_table(spark, data_dir, "labelled_texts", LABELLED_SCHEMA))
    docs = texts.withColumn("doctext", F.coalesce("text", F.lit("")))
    tagged = (document_hits(docs, rules)
              .select("doc_key", F.col("goal").cast("int").alias("g")).distinct())
    goals = spark.range(1, 18).select(F.col("id").cast("int").alias("goal"))
    labelled = texts.groupBy("goal").agg(F.count("*").alias("labelled"))
    tagged_n = tagged.groupBy(F.col("g").alias("goal")).agg(F.count("*").alias("tagged"))
    both = (tagged.join(texts.select("doc_key", "goal"), "doc_key")
            .filter(F.col("g") == F.col("goal")).groupBy("goal").agg(F.count("*").alias("both")))
    out = (goals.join(labelled, "goal", "left").join(tagged_n, "goal", "left")
           .join(both, "goal", "left").fillna(0, ["labelled", "tagged", "both"]))
    return out.select(
        "goal", F.col("labelled").cast("bigint"), F.col("tagged").cast("bigint"),
        F.col("both").cast("bigint"),
        F.when(F.col("tagged") > 0, F.col("both") / F.col("tagged")).alias("precision"),
        F.when(F.col("labelled") > 0, F.col("both") / F.col("labelled")).alias("recall"))


def rule_precision_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal and section of the catalogue: precision and recall against the community labels.

    ``labelled`` counts the texts labelled with the goal, ``tagged`` those that match a rule of
    the section, and ``both`` those that do both.
    """
    from goaltag.sources.corpus import LABELLED_SCHEMA, read_table, with_row_key

    rules = PreparedRules.from_catalogue(load_catalogue(spark, data_dir))
    texts = with_row_key(read_table(spark, data_dir, "labelled_texts", LABELLED_SCHEMA))
    docs = (texts.withColumn("doctext", F.coalesce("text", F.lit("")))
            .withColumnRenamed("goal", "label"))
    goal = F.col("goal").cast("int").alias("goal")
    sections = rules.tags.select(goal, "section").distinct()
    labelled = texts.groupBy("goal").agg(F.count("*").alias("labelled"))
    tagged = (document_hits(docs, rules, ["label"]).select("doc_key", "label", goal, "section").distinct()
              .groupBy("goal", "section")
              .agg(F.count("*").alias("tagged"), F.count_if(F.col("label") == F.col("goal")).alias("both")))
    out = (sections.join(labelled, "goal", "left").join(tagged, ["goal", "section"], "left")
           .fillna(0, ["labelled", "tagged", "both"]))
    return out.select(
        "goal", "section", "labelled", "tagged", "both",
        F.when(F.col("tagged") > 0, F.col("both") / F.col("tagged")).alias("precision"),
        F.when(F.col("labelled") > 0, F.col("both") / F.col("labelled")).alias("recall"))


def _distinct_words(docs: DataFrame) -> DataFrame:
    """``token``: the distinct words and blend tokens of each document, told apart within its row."""
    return docs.select(F.explode(T.vocabulary(T.strip_html(F.col("doctext")))).alias("token"))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent rows containing each plain word term of the rules, 0 for absent terms."""
    from goaltag.operators.rules import rule_terms

    terms = (rule_terms(load_catalogue(spark, data_dir)).filter(F.col("kind") == "word")
             .select("term").distinct().cache())
    words = _distinct_words(load_documents(spark, data_dir))
    found = (words.join(F.broadcast(terms), words["token"] == terms["term"], "left_semi")
             .groupBy("token").agg(F.count("*").alias("n_rows")))
    return (terms.join(found, terms["term"] == found["token"], "left")
            .select("term", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def expand_wildcards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus word each wildcard pattern matches and the patent rows containing it."""
    from goaltag.operators.match import expand_wildcards as expand
    from goaltag.operators.rules import rule_terms

    terms = rule_terms(load_catalogue(spark, data_dir)).filter(F.col("kind") != "word")
    patterns = (terms.select(F.lit("doctext").alias("field"), "kind",
                             F.regexp_replace("term", r"^\*|\*$", "").alias("value"),
                             F.col("term").alias("pattern")).distinct().cache())
    # Cached, so that Spark does not look at the parts of words before they are counted.
    per_word = (_distinct_words(load_documents(spark, data_dir)).groupBy("token")
                .agg(F.count("*").alias("n_rows")).withColumn("field", F.lit("doctext")).cache())
    matched = expand(per_word, patterns)
    return matched.select("pattern", F.col("token").alias("word"), "n_rows")
