"""Substring deduplication: remove passages that an earlier document already has.

A window of ``WINDOW`` consecutive words is repeated if a document with a smaller id has the
same words in a row. Every word covered by such a window is removed.

Windows are dealt to shards by content: each belongs to the smallest hash among the
``ANCHOR``-word phrases in it, so equal windows meet in one shard wherever they stand. Where
many documents have that phrase, the next smallest one decides along with it.
Phrases that only one document has cannot lie in a repeated window, which rules out most text
before any of it is moved. What remains are short passages of consecutive windows; equal ones
are sent once per slab of texts, as text, so that no two words are taken for each other. Each shard builds a compressed FM-index of its distinct
passages and streams them through it by backward search; intervals that reach the window
length name the smallest document that has the window.

Words are runs without ASCII white space, compared unchanged. Null texts have no words. Rows
without an id are left whole and remove nothing. Rows that repeat an id are parts of one
document and remove nothing from each other. Other columns do not take part. Ids must be
integers. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goaltag.llm.fm_index import PassageIndex
from goaltag.llm.store import documents, saved
from goaltag.llm.words import Slab, joined_words, mix, slabs, windows
from goaltag.session import ship_package

WINDOW = 13
ANCHOR = 4
#: Windows in a passage at most; passages overlap, so no window is lost.
LONGEST_RUN = 64
#: Words after which a shard's index is closed, at the next change of anchor.
INDEX_WORDS = 300_000
#: Rows in which frequent anchors are looked up, and the share of anchors that counts as such.
SAMPLE_ROWS = 20_000
FREQUENT = 2e-4


def _anchors(slab: Slab, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor (smallest phrase hash) and next smallest hash of each window within a text."""
    phrases = windows(words, ANCHOR)
    n = len(words) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    least, following = phrases[:n].copy(), np.full(n, np.iinfo(np.uint64).max)
    for k in range(1, WINDOW - ANCHOR + 1):
        phrase = phrases[k:k + n]
        between = np.where(phrase == least, following, np.maximum(phrase, least))
        np.minimum(following, between, out=following)
        np.minimum(least, phrase, out=least)
    text = slab.text_of_word
    inside = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    return inside, least[inside].view(np.int64), following[inside].view(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, id) for the distinct anchors of each text."""
    for batch in batches:
        ids = np.asarray(batch["id"])
        for slab in slabs(batch["text"]):
            first, anchor, _ = _anchors(slab, slab.word_hashes())
            text = slab.text_of_word[first]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[new]), pa.array(ids[slab.row + text[new]])], ["anchor", "id"])


def _key(words: bytes) -> bytes:
    return blake2b(words, digest_size=16).digest()


def _spaced(slab: Slab) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The slab's words with one space between those of a text, and where each starts and ends."""
    said = joined_words(slab, np.ones(len(slab.starts), bool)).buffers()[2].to_pybytes()
    length = slab.ends - slab.starts
    breaks = np.append(0, np.cumsum(slab.text_of_word[1:] != slab.text_of_word[:-1]))[:len(length)]
    ends = np.cumsum(length + 1) - 1 - breaks
    return said, ends - length, ends


def _passages(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose anchor other documents have, too."""
    for batch in batches:
        ids = np.asarray(batch["id"])
        for slab in slabs(batch["text"]):
            words = slab.word_hashes()
            first, anchor, following = _anchors(slab, words)
            text = slab.text_of_word[first]
            shared = batch["anchors"].slice(slab.row, slab.n)
            owner = np.repeat(np.arange(slab.n), np.asarray(shared.value_lengths()))
            wanted = np.zeros(len(first), bool)
            edges, own = np.searchsorted(text, np.arange(slab.n + 1)), np.searchsorted(owner, np.arange(slab.n + 1))
            flat = np.asarray(shared.flatten())
            for k in range(slab.n):
                wanted[edges[k]:edges[k + 1]] = np.isin(anchor[edges[k]:edges[k + 1]], flat[own[k]:own[k + 1]])
            anchor = np.where(np.isin(anchor, frequent), mix((anchor ^ following).view(np.uint64)).view(np.int64), anchor)
            first, anchor, text = first[wanted], anchor[wanted], text[wanted]
            if not len(first):
                continue
            start = np.ones(len(first), bool)
            start[1:] = (np.diff(first) != 1) | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            run = np.flatnonzero(start)
            place = np.arange(len(first)) - np.repeat(run, np.diff(np.append(run, len(first))))
            run = np.flatnonzero(place % LONGEST_RUN == 0)
            last = first[np.append(run[1:], len(first)) - 1] + WINDOW - 1
            said, starts, ends = _spaced(slab)
            passages = [said[a:b] for a, b in zip(starts[first[run]].tolist(), ends[last].tolist())]
            keys = list(map(_key, passages))
            # Words go along once for equal passages of a slab, with the range of their ids.
            number: dict[bytes, int] = {}
            group = np.array([number.setdefault(k, len(number)) for k in keys])
            owner = ids[slab.row + text[run]]
            least, most = np.full(len(number), np.iinfo(np.int64).max), np.full(len(number), np.iinfo(np.int64).min)
            np.minimum.at(least, group, owner)
            np.maximum.at(most, group, owner)
            sent = np.append(True, group[1:] > np.maximum.accumulate(group)[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array(first[run] - slab.first[text[run]]), pa.array(anchor[run]),
                 pa.array(keys, pa.binary()), pa.array([p if s else None for p, s in zip(passages, sent)], pa.binary()),
                 pa.array(least[group]), pa.array(most[group])],
                ["id", "start", "anchor", "passage", "words", "least", "most"])


class _Shard:
    """Passages of one shard, gathered until they fill an index."""

    def __init__(self):
        self.words: dict[bytes, bytes] = {}
        self.ids: dict[bytes, tuple[int, int]] = {}
        self.size = 0

    def add(self, words: bytes, least: int, most: int) -> None:
        key = _key(words)
        if key in self.words:
            low, high = self.ids[key]
            self.ids[key] = min(low, least), max(high, most)
        else:
            self.words[key], self.ids[key] = words, (least, most)
            self.size += words.count(b" ") + 1

    def search(self) -> pa.RecordBatch:
        """Runs of repeated windows in the passages, with the smallest id that has them."""
        parts = list(slabs(pa.array(self.words.values(), pa.binary())))
        lengths = np.concatenate([np.diff(slab.first) for slab in parts])
        index = PassageIndex(np.concatenate([slab.word_hashes() for slab in parts]), np.append(0, np.cumsum(lengths)))
        least, most = np.array(list(self.ids.values()), np.int64).T
        first, low, high = index.repeated(WINDOW, least < most)
        ids = index.least(least, low, high)
        useful = ids < most[index.passage[first]]  # some document with this passage comes later
        order = np.argsort(first[useful])
        first, ids = first[useful][order], ids[useful][order]
        new = np.ones(len(first), bool)
        new[1:] = (np.diff(first) != 1) | (ids[1:] != ids[:-1])
        run, keys = np.flatnonzero(new), list(self.words)
        place = (first - index.start[first])[run]
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[k] for k in index.passage[first[run]].tolist()], pa.binary()), pa.array(place),
             pa.array(np.diff(np.append(run, len(first)))), pa.array(ids[run])], ["passage", "place", "n", "least"])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search sorted passages, index by index; an index ends where the anchor changes."""
    shard, last = _Shard(), None
    for batch in batches:
        for anchor, *passage in zip(*(batch[c].to_pylist() for c in ("anchor", "words", "least", "most"))):
            if shard.size > INDEX_WORDS and anchor != last:
                yield shard.search()
                shard = _Shard()
            last = anchor
            shard.add(*passage)
    if shard.size:
        yield shard.search()


def _shared_anchors(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """(id, anchors): the anchors of each document that others have, too.

    Anchors are counted where they meet after one shuffle. Frequent ones are known to be shared,
    so they stay spread out by document.
    """
    target = F.when(F.col("frequent"), F.col("id")).otherwise(F.col("anchor"))
    together = Window.partitionBy("target", "anchor")
    return (rows.mapInArrow(_phrases, "anchor long, id long")
            .join(F.broadcast(frequent), "anchor", "left")
            .select("anchor", "id", "frequent", target.alias("target")).repartition("target")
            .withColumn("shared", F.min("id").over(together) < F.max("id").over(together))
            .filter("shared OR frequent").groupBy("id").agg(F.collect_set("anchor").alias("anchors")))


def _frequent_anchors(rows: DataFrame) -> DataFrame:
    """(anchor, frequent): at most 1 / ``FREQUENT`` anchors that many documents of a bounded sample have.

    The sample decides only where rows go, never the result.
    """
    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    return saved(rows.sample(share, seed=7).mapInArrow(_phrases, "anchor long, id long")
                 .stat.freqItems(["anchor"], FREQUENT)
                 .select(F.explode("anchor_freqItems").alias("anchor"), F.lit(True).alias("frequent")),
                 "frequent-anchors")


def repeated_windows(rows: DataFrame) -> DataFrame:
    """(id, runs): first word and number of the windows of each document that a smaller id has.

    ``rows`` is (key, id, text) with long ids; ``key`` is the id, or a stand-in where it is null.
    """
    named = rows.filter("id IS NOT NULL AND text IS NOT NULL").select("id", "text")
    frequent = _frequent_anchors(named)
    split = np.array([r["anchor"] for r in frequent.select("anchor").collect()], np.int64)
    passages = rows.join(_shared_anchors(named, frequent).withColumnRenamed("id", "key"), "key").mapInArrow(
        lambda batches: _passages(batches, split), "id long, start long, anchor long, passage binary, words binary, least long, most long")
    found = (passages.filter("words IS NOT NULL").select("anchor", "words", "least", "most")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_indexed, "passage binary, place long, n long, least long"))
    return (passages.select("id", "start", "passage").join(found, "passage").filter("least < id")
            .groupBy("id").agg(F.collect_list(F.struct((F.col("start") + F.col("place")).alias("first"), "n")).alias("runs")))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch["runs"]
        for slab in slabs(batch["text"]):
            raw = slab.data.tobytes()
            counts, texts = [], []
            for k in range(slab.n):
                words = slice(slab.first[k], slab.first[k + 1])
                kept = np.ones(words.stop - words.start, bool)
                for run in runs[slab.row + k].as_py() or ():
                    kept[run["first"]:run["first"] + run["n"] + WINDOW - 1] = False
                counts.append((len(kept), len(kept) - int(kept.sum())))
                texts.append(b" ".join([raw[a:b] for a, b in zip(slab.starts[words][kept].tolist(),
                                                                 slab.ends[words][kept].tolist())]))
            n_words, n_removed = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(slab.row, slab.n), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_removed and kept_text (words joined by a space)."""
    ship_package(docs.sparkSession)
    number = F.col(id_column).cast("long")
    # A key without nulls lets Spark shuffle the texts once for both joins.
    rows = docs.select(F.coalesce(number, F.lit(-1 << 63)).alias("key"), number.alias("id"), F.col(text).alias("text"))
    return (rows.join(repeated_windows(rows).withColumnRenamed("id", "key"), "key", "left")
            .mapInArrow(_cleaned, "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_column))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all ``documents``; a digest stands in for the kept text."""
    cleaned = remove_repeated_passages(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
