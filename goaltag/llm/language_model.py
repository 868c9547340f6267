"""A bigram language model of a corpus, learned and applied where its words meet.

The chance of a word ``w`` after ``v`` is ``(c(vw) + PRIOR * p(w)) / (c(v) + PRIOR)``: the counts
of the word pair, drawn towards the word's own share ``p(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1))``.
A text's tokens are its words and one end, which also stands before its first word, so the
chances of all texts sum to one. The log of a text's chance is a sum in which the upper part of
each fraction needs counts of ``w`` only, and so does the lower part of the next one.

So the corpus is dealt into shards by word, once, for learning and scoring alike. A shard holds its
learned pairs in a trie of two levels, words and the contexts before them, all coded as
Elias-Fano sequences: the words, the monotone pointers to their contexts, and the contexts, which
are numbered relative to their word so that one rising sequence holds all. Chances are quantised to
``LEVELS`` steps. Occurrences are looked up by successor search between a word's pointers, and the
shard returns one sum per document.

The number of shards grows with the corpus, and a word too frequent for one shard is spread over
all by the word before it; how often such words occur is known from a count of all words. Within a
shard, a context is known by 40 bits of its hash: one in a million lookups of an unseen pair
may take it for another one. Counts of single words are exact, and so is the unigram score.

Words are runs without ASCII white space, with A-Z lower-cased. Null and empty texts consist of their end.
Rows that repeat an id, null included, count as parts of one document and give one row. Where no text is
learned, all tokens are alike. Other columns do not take part. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.elias_fano import EliasFano, mapped
from goaltag.llm.store import documents, saved
from goaltag.llm.words import Slab, mix, slabs
from goaltag.session import ship_package

PRIOR = 500.0
LEVELS = 1 << 16
SHARD_TOKENS = 1_500_000
#: A word with more tokens than this share of a shard is spread over all shards.
FREQUENT = 1 / 8
END = np.uint64(0x5DEECE66D1CE4E5B)
CONTEXT_BITS = 40


def _tokens(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each token: the words of a text, then its end."""
    text = np.repeat(np.arange(slab.n), np.diff(slab.first) + 1)
    tokens = np.full(len(text), END)
    tokens[np.arange(len(slab.starts)) + slab.text_of_word] = slab.word_hashes(lower=True)
    return tokens, text


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = np.asarray(batch["learn"].cast(pa.int8()), np.int64)
        for slab in slabs(batch["text"]):
            tokens, text = _tokens(slab)
            words, member = np.unique(tokens, return_inverse=True)
            learned = np.bincount(member, learn[slab.row + text], len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(member)), pa.array(learned)], ["word", "n", "learned"])


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows start that differ from the one before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _lengths(starts: np.ndarray, n: int) -> np.ndarray:
    return np.diff(np.append(starts, n))


def _packed(*arrays: np.ndarray) -> tuple[bytes, int]:
    """Arrays as one compressed value, and its size before."""
    data = np.array([a.nbytes for a in arrays], np.int64).tobytes() + b"".join(a.tobytes() for a in arrays)
    return pa.compress(data, codec="zstd", asbytes=True), len(data)


def _unpacked(block: bytes, size: int, *types: str) -> list[np.ndarray]:
    data = pa.decompress(block, size, codec="zstd", asbytes=True)
    edges = np.cumsum(np.append(8 * len(types), np.frombuffer(data, np.int64, len(types))))
    return [np.frombuffer(data[a:b], kind) for a, b, kind in zip(edges, edges[1:], types)]


#: Words, pairs per word, contexts (5 bytes each), documents per pair, document and count of each;
#: then per document its id, whether it is learned from and whether it has an id.
_BLOCK = ("u8", "u4", "u1", "u4", "u4", "u4", "i8", "?", "?")


def _dealt(n_shards: int, frequent: np.ndarray):
    """Word pairs of each slab by shard: one row per slab and shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = np.asarray(batch["learn"].cast(pa.int8())).astype(bool)
            ids, known = np.asarray(batch["id"].fill_null(0)), np.asarray(batch["id"].is_valid())
            for slab in slabs(batch["text"]):
                word, text = _tokens(slab)
                context = np.append(END, word[:-1]) >> np.uint64(64 - CONTEXT_BITS)
                spread = np.isin(word, frequent)
                shard = (np.where(spread, mix(word ^ context), mix(word)) % np.uint64(n_shards)).astype(np.int64)
                order = np.lexsort((context, word, shard))  # texts stay in order within a pair
                word, context, text, shard = word[order], context[order], text[order], shard[order]
                edges = np.searchsorted(shard, np.arange(n_shards + 1))
                rows = []
                for k in np.flatnonzero(np.diff(edges)).tolist():
                    own = slice(edges[k], edges[k + 1])
                    w, v, t = word[own], context[own], text[own]
                    each = _firsts(w, v, t)  # a pair in a text
                    pair = _firsts(w[each], v[each])
                    first = _firsts(w[each][pair])
                    members, place = np.unique(t[each], return_inverse=True)
                    contexts = v[each][pair].view(np.uint8).reshape(-1, 8)[:, :CONTEXT_BITS // 8]
                    row = slab.row + members
                    rows.append((k, *_packed(
                        w[each][pair][first], _lengths(first, len(pair)).astype("u4"), np.ascontiguousarray(contexts.T),
                        _lengths(pair, len(each)).astype("u4"), place.astype("u4"), _lengths(each, len(w)).astype("u4"),
                        ids[row], learn[row], known[row])))
                shards, blocks, sizes = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards, pa.int32()), pa.array(blocks, pa.binary()), pa.array(sizes, pa.int64())],
                    ["shard", "block", "size"])

    return deal


class PairTrie:
    """Learned words and the contexts before them, with quantised chances."""

    def __init__(self, word: np.ndarray, context: np.ndarray, pairs: np.ndarray, total: dict[int, int],
                 share_of: "Shares"):
        """``word, context`` are sorted and distinct, ``pairs`` counts them; ``total`` has the
        counts of words that other shards hold, too."""
        first = _firsts(word)
        lengths = _lengths(first, len(word))
        words = word[first]
        counts = np.add.reduceat(pairs, first) if len(first) else np.zeros(0, np.int64)
        for k in np.flatnonzero(np.isin(words, np.array(list(total), np.uint64))):
            counts[k] = total[int(words[k])]
        self.counts = mapped(counts)
        self.words = EliasFano(words)
        self.pointers = EliasFano(np.append(first, len(word)))
        rank = np.repeat(np.arange(len(first), dtype=np.uint64), lengths)
        self.contexts = EliasFano(rank << np.uint64(CONTEXT_BITS) | context)
        chance = np.log10(pairs + PRIOR * np.repeat(share_of(counts), lengths))
        self.least, self.step = (chance.min(), max(np.ptp(chance), 1e-9) / (LEVELS - 1)) if len(chance) else (0.0, 1.0)
        self.chances = mapped(np.round((chance - self.least) / self.step).astype(np.uint16))

    def find(self, word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words and of their pairs with a context, -1 where not learned."""
        at = self.words.find(word)
        inside = np.flatnonzero(at >= 0)
        rank, pair = at[inside], np.full(len(at), -1)
        pair[inside] = self.contexts.find(rank.astype(np.uint64) << np.uint64(CONTEXT_BITS) | context[inside],
                                          self.pointers[rank].astype(np.int64), self.pointers[rank + 1].astype(np.int64))
        return at, pair

    def chance(self, pair: np.ndarray) -> np.ndarray:
        return self.least + self.step * self.chances[pair]


class Shares:
    """A word's smoothed share of all learned tokens, from its count."""

    def __init__(self, tokens: int, distinct: int):
        self.whole = tokens + 0.5 * (distinct + 1)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / self.whole


def _scored(total: dict[int, int], share_of: Shares):
    """Learn the pairs of one shard, then sum up the scores of its occurrences by document."""

    def score(table: pa.Table) -> pa.Table:
        parts, n_docs = [], 0
        for block, size in zip(table["block"].to_pylist(), table["size"].to_pylist()):
            words, per_word, contexts, per_pair, place, n, ids, learn, known = _unpacked(block, size, *_BLOCK)
            context = np.zeros(len(per_pair), np.uint64)
            for k, plane in enumerate(contexts.reshape(CONTEXT_BITS // 8, -1)):
                context |= plane.astype(np.uint64) << np.uint64(8 * k)
            starts = np.cumsum(per_pair, dtype=np.int64) - per_pair
            learned = np.add.reduceat(n * learn[place], starts, dtype=np.int64)
            parts.append((np.repeat(words, per_word), context, learned, per_pair, place + np.int64(n_docs), n, ids, known))
            n_docs += len(ids)
        word, context, learned, per_pair, place, n, ids, known = map(np.concatenate, zip(*parts))
        parts.clear()

        order = np.lexsort((context, word))
        order = order[learned[order] > 0]
        first = _firsts(word[order], context[order])
        pairs = np.add.reduceat(learned[order], first) if len(first) else np.zeros(0, np.int64)
        trie = PairTrie(word[order][first], context[order][first], pairs, total, share_of)
        at, pair = trie.find(word, context)
        counts = np.zeros(len(word), np.int64)
        counts[at >= 0] = trie.counts[at[at >= 0]]
        share = share_of(counts)
        upper = np.log10(PRIOR * share)
        upper[pair >= 0] = trie.chance(pair[pair >= 0])

        def per_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(place, np.repeat(values, per_pair) * n, n_docs)

        sums = {"n_tokens": per_document(np.ones(len(word))), "n_known": per_document(counts > 0)}
        return pa.table({"id": pa.array(ids, mask=~known), **{k: v.astype(np.int64) for k, v in sums.items()},
                         "unigram_score": per_document(np.log10(share)),
                         "score": per_document(upper - np.log10(counts + PRIOR))})

    return score


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_tokens, n_known, unigram_score, score and train_tokens.

    The model is learned from the rows that ``learn`` selects. ``n_known`` counts tokens that
    occur there, ``train_tokens`` all tokens there. Scores are log10 chances of the whole text.
    Ids must be integers.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    words = saved(rows.select("text", "learn").mapInArrow(_counted, "word long, n long, learned long")
                  .groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")), "word-counts")
    tokens, learned, distinct = (x or 0 for x in words.agg(
        F.sum("n"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first())
    n_shards = max(1, -(-tokens // SHARD_TOKENS))
    # At most n_shards / FREQUENT words have so many tokens.
    frequent = {int(np.int64(w).view(np.uint64)): n for w, n in words.filter(
        F.col("n") > FREQUENT * SHARD_TOKENS).select("word", "learned").collect()}
    sums = ["n_tokens", "n_known", "unigram_score", "score"]
    return (rows.mapInArrow(_dealt(n_shards, np.array(list(frequent), np.uint64)), "shard int, block binary, size long")
            .groupBy("shard").applyInArrow(_scored(frequent, Shares(learned, distinct)),
                                           "id long, n_tokens long, n_known long, unigram_score double, score double")
            .groupBy("id").agg(*[F.sum(c).alias(c) for c in sums])
            .select(F.col("id").alias(id_column), *sums, F.lit(learned).cast("long").alias("train_tokens")))


def held_out(doc_id: Column) -> Column:
    """One document in five is not learned from, chosen by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` by a model of those that are not held out."""
    scored = score_texts(documents(spark, data_dir), ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("unigram_score").alias("base_score"), "score")
