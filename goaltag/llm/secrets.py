"""Secret scans: credentials in texts, and who else has them.

Plain patterns find assignments to names such as ``password``, access keys and long hex
strings (the base spans), which always count. Other strings only look like a key: long, with
digits and letters of both cases. Whether such a string is live shows in its spread over the
corpus. The hashes of all found values are counted by distinct repositories and owners, after
each distinct text was counted once: a copied document says nothing about its credentials. A
value that different texts in several repositories of several owners hold was copied from a
manual or an example, any other looks like a live credential. Key-like strings of the second
sort are added to the spans, and ``n_live`` counts the spans of a document, base ones
included, whose value looks live.

All work is done by built-in column functions. Spans are counted in characters, ends
exclusive. Null texts count as empty. A null owner is an owner of its own. Repeated rows give
the same spans and count once. Other columns do not take part. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.store import documents, saved

#: Kind, pattern, group that holds the value, least length of the value, characters one of
#: which every match has (to pass over other texts quickly).
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
     2, 6, ":="),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, "A"),
    ("hex", r"[0-9a-f]{24,}", 0, 24, ""),
    ("key", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[A-Z0-9_-]*+[a-z])(?=[a-z0-9_-]*+[A-Z])"
            r"[A-Za-z0-9_-]{20,}+", 0, 20, "0123456789"),
]
BASE = 3
#: Owners, and repositories, up to either of which a value counts as live.
LIVE_OWNERS = 1
LIVE_REPOSITORIES = 1

_MARK, _OTHER = "\u0001", "\u0002"


def _matches(text: Column, pattern: str, group: int, least: int, needs: str) -> Column:
    """Array of (start, end, value) of the matches whose value is long enough.

    Marks are put around each match and its value, and the text is split at them; the lengths
    of the pieces give the places. A mark that the text already has is replaced beforehand by
    another control character, which no pattern matches either.
    """
    marked = F.regexp_replace(text, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}${group}{_MARK}"))
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")
    begin = F.struct(F.lit(0).alias("turn"), F.lit(0).alias("start"), F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        # Pieces come in threes: text between matches, a match, and the match's value.
        turn, at = state["turn"], state["at"]
        match = F.struct(state["start"].alias("start"), at.alias("end"), piece.alias("value"))
        return F.struct(
            ((turn + 1) % 3).alias("turn"),
            F.when(turn == 1, at).otherwise(state["start"]).alias("start"),
            F.when(turn == 2, at).otherwise(at + F.length(piece)).alias("at"),
            F.when((turn == 2) & (F.length(piece) >= least), F.array_append(state["found"], match))
            .otherwise(state["found"]).alias("found"))

    found = F.aggregate(F.split(marked, _MARK), begin, step, lambda state: state["found"])
    if not needs:
        return found
    return F.when(text.rlike(f"[{needs}]"), found).otherwise(none)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted (start, kind, end), joined by commas."""
    names = F.array(*[F.lit(p[0]) for p in PATTERNS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _spans_of_kind(kind: int) -> Column:
    """Array of (start, kind, end, hash of the value) found in the column ``text``."""
    return F.transform(_matches(F.col("text"), *PATTERNS[kind][1:]), lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"),
        F.sha2(m["value"].cast("binary"), 256).alias("value")))


def _count_of_kind(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def _spread(found: DataFrame) -> DataFrame:
    """(value, n_repositories, n_owners) over the whole corpus; copies of a text count for the first of their owners."""
    texts = found.groupBy("value", "content").agg(F.min(F.struct("owner", "repository")).alias("place"))
    # A struct is never null, so a null owner counts as well.
    return texts.groupBy("value").agg(F.count_distinct(F.struct("place.repository")).alias("n_repositories"),
                                      F.count_distinct(F.struct("place.owner")).alias("n_owners"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id") -> DataFrame:
    """One row per document: its id, counts by kind, base_spans, spans and n_live."""
    clean = F.translate(F.coalesce(F.col(text), F.lit("")), _MARK, _OTHER)
    kinds = [_spans_of_kind(k) for k in range(len(PATTERNS))]
    scanned = saved(
        docs.select(F.col(id_column).alias("id"), F.col(owner).cast("string").alias("owner"),
                    F.col(repository).cast("string").alias("repository"), clean.alias("text"))
        .select("id", "owner", "repository", F.xxhash64("text").alias("content"),
                F.concat(*kinds[:BASE]).alias("base"), F.concat(*kinds[BASE:]).alias("more")), "secrets")

    clear = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = (scanned.filter((F.size("base") > 0) | (F.size("more") > 0))
             .select("id", "content", "owner", "repository", F.explode(F.concat("base", clear)).alias("span"))
             .select("id", "content", "owner", "repository", "span.*"))
    live = (_spread(found).filter((F.col("n_owners") <= LIVE_OWNERS) | (F.col("n_repositories") <= LIVE_REPOSITORIES))
            .select("value"))
    # Repeated rows give the same spans, so a set holds each of them once.
    by_document = (found.join(live, "value").groupBy("id", "content")
                   .agg(F.collect_set(F.struct("start", "kind", "end")).alias("live")))
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    none = F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int>>)")
    left, right = scanned.withColumn("base", plain).alias("l"), by_document.alias("r")
    joined = (left.join(right, F.expr("l.content = r.content AND l.id <=> r.id"), "left")
              .select("l.id", "base", F.coalesce("live", none).alias("live")))
    counts = [_count_of_kind(k).alias(f"n_{PATTERNS[k][0]}") for k in range(BASE)]
    added = F.filter("live", lambda s: s["kind"] >= BASE)
    return joined.select(F.col("id").alias(id_column), *counts, _listed(F.col("base")).alias("base_spans"),
                         _listed(F.concat("base", added)).alias("spans"), F.size("live").cast("long").alias("n_live"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all ``documents``; each stands for a repository, its source for the owner."""
    return (find_secrets(documents(spark, data_dir))
            .withColumn("base_sha256", F.sha2(F.col("base_spans").cast("binary"), 256)).drop("base_spans"))
