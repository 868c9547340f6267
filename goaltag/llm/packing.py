"""Best-fit packing of documents into training sequences of a fixed length.

Documents are cut into pieces of at most ``capacity`` words. Pieces are dealt to shards by a
hash of their document, and each shard fills its own sequences, longest piece first: bins are
kept in order of the room they have left, and a piece goes to the tightest bin that can hold
it and does not conflict with it. The search moves on to the next roomier bin until one fits,
and opens a new bin if none does.

Each bin carries two bitmaps of 64 slots. One has the sources in it: sources share the slots
in proportion to their rows, so that a bin gets a mix of sources while a source with a third
of the corpus can still fill its third of every bin. The other has the duplicate clusters in
it, so that copies of a text are never trained on side by side. Two clusters may share a slot;
that costs a little room, never a wrong neighbour.

Null and empty documents have no words; they get one piece of length 0, so that no row is
lost. Null sources and clusters are a source and a cluster of their own. Rows that repeat an
id are packed one by one. Other columns do not take part. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.store import documents, saved
from goaltag.session import ship_package

CAPACITY = 2048
SLOTS = 64
#: Rows of a shard on average; a shard is packed by one task, in memory.
SHARD_ROWS = 10_000


class Bins:
    """The open bins of a shard, in order of the room left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[tuple[int, int]] = []  # (room, bin)
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """(bin, offset) for a piece; ``source`` and ``cluster`` are its single-bit maps."""
        at = bisect_left(self.rooms, (length, -1))
        while at < len(self.rooms):
            room, own = self.rooms[at]
            if not (self.sources[own] & source or self.clusters[own] & cluster):
                del self.rooms[at]
                break
            at += 1
        else:
            room, own = self.capacity, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        self.sources[own] |= source
        self.clusters[own] |= cluster
        if room > length:
            insort(self.rooms, (room - length, own))
        return own, self.capacity - room


def _source_slots(rows: DataFrame) -> DataFrame:
    """(source, slots) of the sources with more than one slot, which can be at most ``SLOTS``."""
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    return (counts.withColumn("slots", F.round(F.col("n") * SLOTS / max(total, 1)).cast("int"))
            .filter("slots > 1").select("source", "slots"))


def pack(docs: DataFrame, length: Column, source: Column, cluster: Column, id_column: str = "doc_id",
         capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document's id, piece, first_word, n_words, sequence_id and offset.

    ``length`` counts a document's words. ``sequence_id`` is unique; ``offset`` is where the
    piece starts in its sequence.
    """
    ship_package(docs.sparkSession)
    rows = saved(docs.select(
        F.col(id_column).alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("length"),
        F.coalesce(source.cast("string"), F.lit("")).alias("source"),
        F.xxhash64(cluster).alias("cluster")), "lengths")
    n_shards = max(1, -(-rows.count() // SHARD_ROWS))

    slots = F.coalesce("slots", F.lit(1))
    first_slot = F.xxhash64("source")
    slot = F.pmod(first_slot + F.pmod(F.xxhash64("id", F.lit(1)), slots), F.lit(SLOTS)).cast("int")
    pieces = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("length") / capacity), F.lit(1)).cast("int") - 1)
    dealt = (rows.join(F.broadcast(_source_slots(rows)), "source", "left")
             .select("id", "length", F.pmod("cluster", F.lit(SLOTS)).cast("int").alias("cluster"), slot.alias("slot"),
                     F.pmod(F.xxhash64("id"), F.lit(n_shards)).alias("shard"), F.explode(pieces).alias("piece"))
             .withColumn("first_word", F.col("piece").cast("long") * capacity)
             .withColumn("n_words", F.least(F.lit(capacity), F.col("length") - F.col("first_word")))
             .repartition("shard")
             .sortWithinPartitions("shard", F.desc("n_words"), "id", "piece"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, bins = None, Bins(capacity)
        for batch in batches:
            places = []
            columns = (batch[c].to_pylist() for c in ("shard", "n_words", "piece", "slot", "cluster"))
            for own, n_words, piece, slot, cluster in zip(*columns):
                if own != shard:
                    shard, bins = own, Bins(capacity)
                number, offset = bins.place(n_words, 1 << slot, 1 << cluster)
                places.append((own << 40 | number, offset))
            sequence, offset = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("id", "piece", "first_word", "n_words")), pa.array(sequence), pa.array(offset)],
                ["id", "piece", "first_word", "n_words", "sequence_id", "offset"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (dealt.mapInArrow(packed, f"id {kind}, piece int, first_word long, n_words long, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space."""
    return F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source); texts alike but for case and spacing are a cluster."""
    same = F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", " ")
    return pack(docs, word_count(), F.col("source"), same)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents``."""
    return pack_documents(documents(spark, data_dir))
