"""Rule catalogue jobs: XML rule files to translated rules, validation, stored-rule table.

The catalogue has one row per kept query line: ``rule_id, goal, section, text``. ``rule_id``
numbers kept lines from 1 by goal (as a number), then position in the file. Lines are kept
when they have text and their definition has a section: the last ``/`` segment of the
identifier, else the subquery identifier; a definition with neither is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goaltag.functions.rewrite import group_alternatives, grouping_missed_udf, translate
from goaltag.operators.rules import MatchOptions, compile_rules, rule_terms as _rule_terms
from goaltag.session import run_dir, ship_package
from goaltag.sources.corpus import table_path
from goaltag.sources.rule_files import has_text, read_rule_files, rule_definitions, rule_lines

CATALOGUE_SCHEMA = "rule_id bigint, goal string, section string, text string"
STORED_RULE_TABLE = "pq_sdg_queries_en"
QUERY_PREFIX = "@@relaxed @doctext "



def quirk_tests(raw) -> dict:
    """Raw-line tests for the rewrite quirks, case-sensitive."""
    return {
        # an operator word touches a letter, so it is replaced inside a word (LAND -> L)
        "Q1": raw.rlike(r"\p{L}(?:AND|OR)|(?:AND|OR)\p{L}"),
        # negation becomes the plain word NOT
        "Q3": raw.contains("AND NOT"),
        # a W/n operator other than W/1, W/2, W/3, W/6 (W/15 is misread as W/1 + 5)
        "Q4": raw.rlike(r"W/(?!(?:1|2|3|6)(?!\d))\d"),
        # AND is erased before OR alternatives are grouped
        "Q5": raw.contains(" AND ") & raw.contains(" OR "),
    }


def _goal_number(goal):
    return goal.cast("int")


def number_rules(lines: DataFrame) -> DataFrame:
    """Add ``rule_id``: 1.. by goal number, then file, definition and line position.

    Lines are numbered within each file in parallel; only one row per file (its line count)
    takes part in the global running sum that gives each file its offset.
    """
    order = ["goal_no", "file_name"]
    local = lines.withColumn("goal_no", _goal_number(F.col("goal"))).withColumn(
        "local_id", F.row_number().over(
            Window.partitionBy(*order).orderBy("def_pos", "line_pos")))
    offsets = (local.groupBy(*order).agg(F.count("*").alias("n"))
               .withColumn("offset", F.sum("n").over(
                   Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)))
               .select(*order, F.coalesce("offset", F.lit(0)).alias("offset")))
    return (local.join(F.broadcast(offsets), order)
            .withColumn("rule_id", (F.col("offset") + F.col("local_id")).cast("bigint"))
            .drop("offset", "local_id", "goal_no"))


def quirk_flags(raw) -> F.Column:
    """Array of the quirk labels a raw line shows (Q1, Q3, Q4, Q5)."""
    return F.filter(F.array(*[F.when(test, F.lit(q)) for q, test in quirk_tests(raw).items()]),
                    lambda x: x.isNotNull())


def extract_catalogue(rule_files: DataFrame) -> DataFrame:
    """Catalogue rows with a ``warnings`` array (quirks Q1, Q3-Q6) and the ``raw`` line."""
    ship_package(rule_files.sparkSession)
    kept = rule_lines(rule_files).filter(F.col("section").isNotNull() & has_text(F.col("raw")))
    numbered = number_rules(kept).withColumn("translated", translate(F.col("raw")))
    with_text = numbered.withColumn("text", group_alternatives(F.col("translated")))
    warnings = F.concat(quirk_flags(F.col("raw")), F.when(
        grouping_missed_udf(F.col("translated")), F.array(F.lit("Q6")))
        .otherwise(F.array().cast("array<string>")))
    return with_text.select("rule_id", "goal", "section", "text", warnings.alias("warnings"),
                            "raw")


def write_catalogue(catalogue: DataFrame, path: str) -> DataFrame:
    """Write the catalogue with its warnings as Parquet to a new folder and read the rules back,
    schema declared."""
    catalogue.select("rule_id", "goal", "section", "text", "warnings").write.parquet(path)
    return catalogue.sparkSession.read.schema(CATALOGUE_SCHEMA).parquet(path)


def load_catalogue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Extract the catalogue from ``rule_files`` of a data folder, written to ``output`` or a run folder."""
    files = read_rule_files(spark, table_path(data_dir, "rule_files"))
    return write_catalogue(extract_catalogue(files), output or run_dir(spark, "catalogue"))


def with_tags(catalogue: DataFrame) -> DataFrame:
    """Add ``tags = goal, ', ', section`` (e.g. ``6, 6.10``)."""
    return catalogue.withColumn("tags", F.concat_ws(", ", "goal", "section"))


def validate(catalogue: DataFrame, options: MatchOptions | None = None) -> DataFrame:
    """Rejected rules with the reason of their first failing check."""
    compiled = compile_rules(catalogue, options)
    return (catalogue.join(compiled.rejected, "rule_id")
            .select("rule_id", "goal", "section", "text", F.col("error").alias("reason")))


def stored_rules(catalogue: DataFrame) -> DataFrame:
    """Stored-rule rows: ``rule_id, query, tags`` with the relaxed full-text field prefix."""
    return with_tags(catalogue).select(
        "rule_id", F.concat(F.lit(QUERY_PREFIX), F.col("text")).alias("query"), "tags")


def bulk_lines(stored: DataFrame, table: str = STORED_RULE_TABLE) -> DataFrame:
    """One compact bulk-insert JSON object per stored rule: ``rule_id, line``."""
    doc = F.struct("query", "tags").alias("doc")
    insert = F.struct(F.lit(table).alias("table"), doc).alias("insert")
    return stored.select("rule_id", F.to_json(F.struct(insert)).alias("line"))


def write_ndjson(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text to a new folder, one JSON object per line."""
    lines.select("line").write.text(path)


def reset_rule_table(spark: SparkSession, name: str, location: str,
                     options: MatchOptions | None = None) -> None:
    """Replace the named stored-rule table with an empty one carrying the analysis options."""
    opts = options or MatchOptions()
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (rule_id BIGINT, query STRING, tags STRING) USING parquet "
        f"LOCATION '{location}' TBLPROPERTIES ('html_strip'='1', 'stopwords'='english', "
        f"'blend_chars'='-,+,&', 'min_infix_len'='{opts.min_infix}', 'morphology'='none')")


def load_rules(stored: DataFrame, name: str) -> None:
    """Append rules to the stored-rule table; no deduplication, so a second load repeats."""
    stored.select("rule_id", "query", "tags").write.insertInto(name)


# ---- jobs over a data folder: (spark, data_dir) -> DataFrame -------------------------------


def extract_rule_catalogue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The rule catalogue of a data folder's rule files, written to Parquet and read back.

    ``output`` names the new folder to write, which also holds each line's warnings.
    """
    return load_catalogue(spark, data_dir, output)


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue rule that cannot be matched, with the reason."""
    return validate(load_catalogue(spark, data_dir))


def rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct analysed leaf terms per accepted rule with kind word/prefix/suffix/infix."""
    return _rule_terms(load_catalogue(spark, data_dir))


def catalogue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal: definitions, lines, kept and dropped lines, sections, rejected rules."""
    files = read_rule_files(spark, table_path(data_dir, "rule_files"))
    defs = rule_definitions(files)
    per_file = defs.groupBy("goal").agg(F.count("*").alias("definitions"),
                                         F.sum(F.size("lines")).alias("lines"))
    catalogue = write_catalogue(extract_catalogue(files), run_dir(spark, "catalogue"))
    kept = catalogue.groupBy("goal").agg(F.count("*").alias("kept"),
                                         F.countDistinct("section").alias("sections"))
    rejected = validate(catalogue).groupBy("goal").agg(F.count("*").alias("rejected"))
    goals = spark.range(1, 18).select(F.col("id").cast("string").alias("goal"))
    out = (goals.join(per_file, "goal", "left").join(kept, "goal", "left").join(rejected, "goal", "left")
           .fillna(0, ["definitions", "lines"]))
    return out.select(
        F.col("goal").cast("int").alias("goal"),
        F.col("definitions").cast("bigint").alias("definitions"),
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        (F.col("lines") - F.coalesce("kept", F.lit(0))).cast("bigint").alias("dropped"),
        F.coalesce("sections", F.lit(0)).cast("bigint").alias("sections"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))


def rule_quirk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept catalogue lines per goal showing each rewrite quirk (Q1, Q3, Q4, Q5)."""
    files = read_rule_files(spark, table_path(data_dir, "rule_files"))
    kept = rule_lines(files).filter(F.col("section").isNotNull() & has_text(F.col("raw")))
    return (kept.select(F.col("goal").cast("int").alias("goal"),
                        F.explode(quirk_flags(F.col("raw"))).alias("quirk"))
            .groupBy("goal", "quirk").agg(F.count("*").alias("lines")))


def rule_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query line of the rule files with its definition, section and whether it is kept.

    A line is kept when it holds text and its definition has a section; the others are what
    the catalogue drops.
    """
    files = read_rule_files(spark, table_path(data_dir, "rule_files"))
    lines = rule_lines(files)
    kept = F.col("section").isNotNull() & has_text(F.col("raw"))
    return lines.select(F.col("goal").cast("int").alias("goal"), "file_name", "def_pos",
                        "line_pos", "section", "raw", kept.alias("kept"))


def rule_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compiled form of every catalogue rule: one row per term or group, or the reason
    a rule is rejected."""
    catalogue = load_catalogue(spark, data_dir)
    compiled = compile_rules(catalogue)
    nodes = compiled.nodes.select("rule_id", "node_id", "parent_id", "depth", "kind", "value",
                                  "dist", F.lit(None).cast("string").alias("error"))
    rejected = compiled.rejected.select(
        "rule_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("node_id", "bigint"), ("parent_id", "bigint"), ("depth", "int"),
            ("kind", "string"), ("value", "string"), ("dist", "int"))], "error")
    return nodes.unionByName(rejected)


def export_rules_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-insert JSON lines of the stored rules, written as a text file and returned."""
    lines = bulk_lines(stored_rules(load_catalogue(spark, data_dir))).cache()
    write_ndjson(lines, run_dir(spark, "rules-ndjson"))
    return lines


def ingest_rule_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the stored-rule table, load the catalogue into it, preview and count it."""
    stored = stored_rules(load_catalogue(spark, data_dir)).cache()
    location = run_dir(spark, "stored-rules")
    reset_rule_table(spark, STORED_RULE_TABLE, location)
    load_rules(stored, STORED_RULE_TABLE)
    write_ndjson(bulk_lines(stored), run_dir(spark, "rules-ndjson"))
    table = spark.table(STORED_RULE_TABLE)
    table.orderBy("rule_id").limit(10).show(truncate=80)
    print(f"stored rules: {table.count()}")
    return table
