"""Near-duplicates: an inverted join over the coordinates of MinHash signatures.

Every document gets a signature of ``COORDINATES`` minima over its set of word shingles. Two
documents agree in a coordinate with a chance equal to the similarity of their sets, so those
at 0.75 agree in about 48 of 64; pairs that agree in at least ``MATCHES`` are candidates, and
a pair is linked once its full sets confirm it. At a similarity of 0.75 the chance to miss a
pair is below one in 100,000, and it falls quickly above.

Documents are posted under each (coordinate, value) pair. Three rules keep the postings short:

* values held by one document cannot collide and are skipped, and so is a document left with
  fewer than ``MATCHES`` shared values;
* prefix rule: with all values ordered from rare to frequent, two documents that share
  ``MATCHES`` values share one among the first ``n - MATCHES + 1`` of each, so only those are
  posted. Values that stem from a passage common to many unlike documents are frequent, hence
  last, and are not posted;
* documents with identical sets are represented by one of them.

Rows under one posting are compared inside a task, which returns no pairs but the few links that
tie together what it found alike (see ``blocks``). Postings with the same members are compared
once. What the signatures tie together is a group of candidates; the full sets of each group are
then compared in the same way, with each text sent once unless its group is larger than a task
may hold. In such a group, texts not tied yet are posted under their rarest shingles, by the same
prefix rule. So the tables in between grow with the documents, not with the pairs of a group.
None of them is broadcast: Spark judges a table by the size of its files, and values taken out of
arrays, or ids that compress well, need far more memory than that.

Words are runs without ASCII white space, A-Z lower-cased. A document with fewer words than a
shingle has its whole sequence as one shingle. Null and empty texts have an empty set and are
linked with nothing. Rows without an id are kept and linked with nothing. Rows that repeat an
id are one document whose links are those of all its rows. Other columns do not take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.blocks import OpenSets, distinct_postings, forest, tying_links
from goaltag.llm.components import components
from goaltag.llm.store import documents, likely_rows, saved
from goaltag.llm.words import Slab, odd_keys, slabs, windows
from goaltag.session import ship_package

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
COORDINATES = 64
MATCHES = 32
#: Signatures, and bytes of text, that one task compares with each other.
BLOCK_SIGNATURES = 8192
BLOCK_BYTES = 16 << 20

_KEYS = odd_keys(COORDINATES, 23)[:, None]


def shingle_sets(slab: Slab) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = slab.word_hashes(lower=True)
    shingles = windows(words, SHINGLE_WORDS)
    for first, last in zip(slab.first[:-1], slab.first[1:]):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(shingles[first:last - SHINGLE_WORDS + 1])
        elif last > first:
            yield windows(words[first:last], last - first)
        else:
            yield np.zeros(0, np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, n_bytes, sets, rows, sketches = [], [], [], [], []
        for slab in slabs(batch["text"]):
            n_bytes.extend(np.diff(slab.offsets))
            for shingles in shingle_sets(slab):
                sizes.append(len(shingles))
                if len(shingles):
                    least = ((shingles * _KEYS) >> np.uint64(32)).min(axis=1).astype(np.uint32)
                    sets.append(blake2b(shingles, digest_size=16).digest())
                    rows.append(least.view(np.int32))
                    sketches.append(least.astype(np.uint8).tobytes())
                else:
                    sets.append(None), rows.append(None), sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(n_bytes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(rows, pa.list_(pa.int32())), pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "n_bytes", "set_key", "signature", "sketch"])


def signatures(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, n_bytes, set_key, signature, sketch) of ``docs`` (id, text).

    ``sketch`` holds the last byte of each coordinate: enough to count those that agree, as
    unlike coordinates seldom share it and a pair too many is found out later.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_signatures, f"id {kind}, n_shingles long, n_bytes long, set_key binary, "
                                        "signature array<int>, sketch binary")


def postings(signed: DataFrame) -> DataFrame:
    """(id, value): the values under which each signature is posted, its rarest ones."""
    values = signed.select("id", F.posexplode("signature")).select(
        "id", (F.col("pos") * F.lit(1 << 32) + F.col("col")).alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = (values.join(shared.hint("merge"), "value").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))
              .filter(F.size("shared") >= MATCHES))
    posted = F.slice("shared.value", F.lit(1), F.size("shared") - (MATCHES - 1))
    return ranked.select("id", F.explode(F.array_distinct(posted)).alias("value"))


def rarest_shingles(docs: DataFrame) -> DataFrame:
    """(id, value): shingles under which similar documents of ``docs`` (id, text) must meet.

    Two similar sets share ``SIMILARITY`` percent of either. So with all shingles ordered from rare
    to frequent, they share one among those that come before the last so many of each. Shingles of
    a single document come first, and lead to nobody.
    """
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch["text"]):
                sets = [x.view(np.int64) for x in shingle_sets(slab)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(slab.row, slab.n), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = saved(docs.select("id", "text").mapInArrow(shingled, f"id {kind}, shingles array<long>"), "shingles")
    each = sets.select("id", F.size("shingles").alias("n_all"), F.explode("shingles").alias("value"))
    shared = each.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = (each.join(shared.hint("merge"), "value").groupBy("id", "n_all")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared")))
    needed = F.ceil(F.col("n_all") * SIMILARITY / 100)
    posted = F.slice("shared.value", F.lit(1), F.greatest(F.lit(0), F.size("shared") - needed + 1).cast("int"))
    return ranked.select("id", F.explode(posted).alias("value")).distinct()


def _alike(table: pa.Table) -> pa.Table:
    """Links between rows whose signatures agree in enough coordinates."""
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    return forest(table["id"], lambda row, others: (sketches[others] == sketches[row]).sum(axis=1) >= MATCHES)


def _similar(table: pa.Table) -> pa.Table:
    """Links between rows whose full sets are similar enough."""
    sets = [x for chunk in table["text"].chunks for slab in slabs(chunk) for x in shingle_sets(slab)]
    filled = np.array([len(x) > 0 for x in sets], bool)
    compared = OpenSets([x for x in sets if len(x)])

    def similar(row: int, others: np.ndarray) -> np.ndarray:
        both = compared.shared(row, others)
        return 100 * both >= SIMILARITY * (compared.sizes[row] + compared.sizes[others] - both)

    return forest(table["id"].filter(pa.array(filled)), similar)


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = saved(signatures(rows), "signatures")
    named = signed.filter("id IS NOT NULL AND n_shingles > 0")
    same_set = named.groupBy("set_key").agg(F.min("id").alias("first_id")).hint("merge")
    members = named.select("id", "set_key").join(same_set, "set_key")
    links = members.filter("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    single = saved(named.join(same_set, "set_key").filter("id = first_id")
                   .select("id", "set_key", "n_bytes", "signature", "sketch")
                   .dropDuplicates(["set_key"]), "distinct-sets")

    posted = distinct_postings(saved(postings(single), "postings"), "value")
    alike = tying_links(posted.select(F.col("value").alias("key"), "id", F.lit(1).alias("size")),
                        single.select("id", "sketch"), _alike, BLOCK_SIGNATURES)
    candidates = saved(components(alike).join(single.select("id", "n_bytes").hint("merge"), "id"), "candidates")
    similar = tying_links(candidates.select(F.col("component_id").alias("key"), "id", F.col("n_bytes").alias("size")),
                          likely_rows(rows, candidates.select("id")), _similar, BLOCK_BYTES, rarest_shingles)
    labels = components(similar.unionByName(links))

    component = F.coalesce("component_id", "id")
    return (signed.select("id", "n_shingles").join(labels.hint("merge"), "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with the columns of ``docs``."""
    dropped = (near_copy_groups(docs, id_column, text).filter("NOT kept")
               .select(F.col(id_column).alias("id")).distinct())
    return docs.alias("docs").join(dropped.alias("dropped"), F.expr(f"docs.`{id_column}` = dropped.id"), "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies among all ``documents``."""
    return near_copy_groups(documents(spark, data_dir))
