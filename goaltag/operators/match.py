"""Match many rules against many documents in one pass over the texts (percolation).

Plan, for a corpus of any size and a rule catalogue that fits in a broadcast:

1. Rules share terms and whole groups of terms. Each distinct one is a node that is decided once
   per document, not once per rule.
2. Where the corpus is read, each document is cut at its spaces, and each distinct piece of a batch is
   cut into words and looked up among the terms once.
3. A rule only needs the document it is matched against. So the groups are decided in the same pass,
   lowest first, each for all documents of a batch at once (AND: all parts present; OR: any; NEAR: a
   pair of spans within the distance, either order). Nothing is shuffled.
4. What leaves the pass is one row per document and rule it satisfies, with the columns asked for.

Spans are only kept for nodes under a NEAR, or for all nodes on request; elsewhere a group
records presence only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.operators.rules import LEAF_KINDS, CompiledRules, Node
from goaltag.session import ship_package

SPAN_TYPE = "array<struct<start:int,end:int>>"
#: Distinct pieces of text between spaces that a task remembers the terms of, and how long they may be.
PIECES_REMEMBERED, LONGEST_REMEMBERED = 1 << 17, 64
#: More words than a text has, with the longest reach of a NEAR after them.
TEXT_STEP = 1 << 40


def _pieces(token: Column, kind: str, length: int) -> Column:
    """The parts of a word, ``length`` characters long, that a pattern of this kind compares."""
    size = F.lit(length)
    if kind == "prefix":
        parts = F.array(F.substr(token, F.lit(1), size))
    elif kind == "suffix":
        parts = F.array(F.substr(token, -size, size))
    else:  # all parts in one pass over the word; as plain texts they are told apart by hashing
        parts = F.array_distinct(F.regexp_extract_all(token, F.lit(f"(?=(.{{{length}}}))"), 1))
    return F.when(F.length(token) >= length, F.transform(
        parts, lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("value"))))


def _matched(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Join rows with ``field, token`` to the terms ``field, kind, value, ...`` they match.

    A prefix pattern matches words starting with its literal, a suffix pattern words ending
    with it and an infix pattern words containing it, the literal itself included. ``terms``
    is broadcast: it grows with the rules, not with the corpus.
    """
    lengths = sorted((r["kind"], r["n"]) for r in terms.filter("kind <> 'word'")
                     .select("kind", F.length("value").alias("n")).distinct().collect())
    whole = F.array(F.struct(F.lit("word").alias("kind"), F.col("token").alias("value")))
    pieces = F.array(whole, *[_pieces(F.col("token"), kind, n) for kind, n in lengths])
    offered = words.withColumn("piece", F.explode(F.flatten(F.array_compact(pieces))))
    return (offered.select(*words.columns, "piece.kind", "piece.value")
            .join(F.broadcast(terms), ["field", "kind", "value"]))


def expand_wildcards(vocabulary: DataFrame, patterns: DataFrame) -> DataFrame:
    """``field, token`` and the other columns of both sides for every word a pattern matches."""
    return _matched(vocabulary, patterns.filter("kind <> 'word'"))


def _piece_terms(terms: Iterable[Node], stop_words: Iterable[str]) -> Callable[[str], tuple[int, list]]:
    """A function from a piece of text to its number of words and the terms found in it.

    Words joined by blend characters also count as one whole token. Terms are given by their place in
    ``terms``, with their first and last word in the piece.
    """
    stop = frozenset(stop_words)
    known: dict = {kind: defaultdict(dict) for kind in LEAF_KINDS}  # by kind, then length
    for i, term in enumerate(terms):
        known[term.kind][len(term.value)][term.value] = i
    whole = {value: i for same_length in known["word"].values() for value, i in same_length.items()}
    infixes = [pair for same_length in known["infix"].values() for pair in same_length.items()]
    chunks = regex.compile(T.CHUNK_PATTERN)

    def of_token(token: str) -> list[int]:
        if token in stop:
            return []
        found = [whole.get(token), *(values.get(token[:n]) for n, values in known["prefix"].items()),
                 *(values.get(token[-n:]) for n, values in known["suffix"].items()),
                 *(i for value, i in infixes if value in token)]
        return [i for i in found if i is not None]

    def of_piece(piece: str) -> tuple[int, list]:
        n, found = 0, []
        for chunk in chunks.findall(piece):
            words = [word for word in re.split(T.BLEND_CHARS_PATTERN, chunk) if word]
            found += [(i, at, at) for at, word in enumerate(words, n) for i in of_token(word)]
            if words and chunk != words[0]:
                found += [(i, n, n + len(words) - 1) for i in of_token(chunk)]
            n += len(words)
        return n, found

    remembered = lru_cache(PIECES_REMEMBERED)(of_piece)
    return lambda piece: (remembered if len(piece) <= LONGEST_REMEMBERED else of_piece)(piece)


def _places(texts: pa.Array, look_up: Callable[[str], tuple[int, list]]) -> np.ndarray:
    """Rows ``term, start, end``, sorted and distinct, for the terms found in lower-cased texts.

    Words are numbered through all texts: those of text ``i`` from ``i * TEXT_STEP`` on.
    """
    pieces = pc.split_pattern(texts, " ")
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    looked_up = [look_up(piece) for piece in coded.dictionary.to_pylist()]
    n_words = np.array([n for n, _ in looked_up], np.int64)
    n_found = np.array([len(found) for _, found in looked_up], np.int64)
    terms = np.array([hit for _, found in looked_up for hit in found], np.int64).reshape(-1, 3)

    sizes = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(n_words[codes])])
    first_word = np.arange(len(texts)) * TEXT_STEP - before[np.cumsum(sizes) - sizes]
    position = before[:-1] + np.repeat(first_word, sizes)

    at = np.repeat(np.arange(len(codes)), n_found[codes])
    first = np.cumsum(n_found) - n_found  # of each distinct piece, in ``terms``
    rows = terms[_runs(first[codes], n_found[codes])]
    rows[:, 1:] += position[at, None]
    return _distinct(rows)


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...``, ``sizes[i]`` of them, for each ``i`` in turn."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _distinct(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.diff(rows, axis=0, prepend=-1).any(axis=1)]


@dataclass
class Found:
    """The texts of a batch in which a node holds, and its spans where they matter."""

    texts: np.ndarray
    spans: np.ndarray | None


def _terms_found(places: np.ndarray, leaves: Sequence[Node]) -> Iterator[tuple[int, Found]]:
    """Each leaf that occurs in a batch, with where it does."""
    present, first = np.unique(places[:, 0], return_index=True)
    for i, spans in zip(present, np.split(places[:, 1:], first[1:])):
        yield leaves[i].shape, Found(np.unique(spans[:, 0] // TEXT_STEP), spans if leaves[i].need_span else None)


def _near(left: np.ndarray, right: np.ndarray, dist: int, all_pairs: bool) -> np.ndarray:
    """The spans from a span of one side to one of the other that starts within ``dist`` words after it ends.

    Unless ``all_pairs`` are asked for, each span is paired once at most.
    """
    pairs = []
    for before, after in ((left, right), (right, left)):
        first, last = (np.searchsorted(after[:, 0], before[:, 1] + reach, "right") for reach in (0, dist))
        n = last - first if all_pairs else np.minimum(last - first, 1)
        pairs.append(np.column_stack([np.repeat(before[:, 0], n), after[_runs(first, n), 1]]))
    return _distinct(np.concatenate(pairs))


def _group_found(group: Node, found: Mapping[int, Found], n_texts: int) -> Found | None:
    """Where a group holds, given where its parts do; None if nowhere."""
    parts = [found[part] for part in group.parts if part in found]
    if not parts or (group.kind != "or" and len(parts) < len(group.parts)):
        return None
    if group.kind == "near":
        spans = _near(parts[0].spans, parts[1].spans, group.dist, group.need_span)
        texts = np.unique(spans[:, 0] // TEXT_STEP)
    else:
        n_present = np.bincount(np.concatenate([part.texts for part in parts]), minlength=n_texts)
        holds = n_present >= (1 if group.kind == "or" else len(parts))
        texts = np.flatnonzero(holds)
        if group.need_span:
            spans = np.concatenate([part.spans for part in parts])
            spans = _distinct(spans[holds[spans[:, 0] // TEXT_STEP]])
    return Found(texts, spans if group.need_span else None) if len(texts) else None


def _rows(batch: pa.RecordBatch, columns: Sequence[str], named: Sequence[tuple[int, Found]], id_column: str,
          with_spans: bool) -> Iterator[pa.RecordBatch]:
    """One row per text and id that holds in it, text by text, with the text's ``columns``."""
    if not named:
        return
    texts = np.concatenate([found.texts for _, found in named])
    ids = np.repeat(np.array([i for i, _ in named], np.int64), [len(found.texts) for _, found in named])
    order = np.argsort(texts, kind="stable")
    if with_spans:
        none = np.zeros((0, 2), np.int64)
        spans = [none if found.spans is None else found.spans for _, found in named]
        sizes = np.concatenate([np.diff(np.searchsorted(at[:, 0], np.append(found.texts, len(batch)) * TEXT_STEP))
                                for at, (_, found) in zip(spans, named)])
        ends = np.cumsum(sizes)
        spans = np.concatenate(spans)[_runs((ends - sizes)[order], sizes[order])] % TEXT_STEP
        ends = np.append(0, np.cumsum(sizes[order])).astype(np.int32)
        places = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(spans[:, c].astype(np.int32)) for c in range(2)], ["start", "end"]))
    for at in range(0, len(order), len(batch)):  # no larger than what came in, however many ids hold
        piece = order[at:at + len(batch)]
        rows = {c: batch[c].take(pa.array(texts[piece])) for c in columns} | {id_column: pa.array(ids[piece])}
        if with_spans:
            rows["spans"] = places.slice(at, len(piece))
        yield pa.RecordBatch.from_pydict(rows)


def _scan(docs: DataFrame, fields: Mapping[str, Column], compiled: CompiledRules, columns: Sequence[str],
          id_column: str, with_spans: bool, with_groups: bool) -> DataFrame:
    """``columns..., id_column[, spans]``: the terms, or the whole rules, that hold in each document.

    The rules come to the driver and from there to every task: they grow with the catalogue, not with the corpus.
    """
    ship_package(docs.sparkSession)
    nodes, rules = compiled.graph(all_spans=with_spans and with_groups)
    by_field = {name: [node for node in nodes if node.kind in LEAF_KINDS and node.field == name] for name in fields}
    groups = [node for node in nodes if node.kind not in LEAF_KINDS]
    stop_words = compiled.options.stop_words
    used = {name: f"text of {name}" for name in fields if by_field[name]}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = {name: _piece_terms(by_field[name], stop_words) for name in used}
        for batch in batches:
            held = {}
            for name, column in used.items():
                held.update(_terms_found(_places(batch[column], look_up[name]), by_field[name]))
            if with_groups:
                for group in groups:
                    if where := _group_found(group, held, len(batch)):
                        held[group.shape] = where
                named = [(rule, held[shape]) for rule, shape in rules if shape in held]
            else:
                named = list(held.items())
            yield from _rows(batch, columns, named, id_column, with_spans)

    texts = docs.select(*columns, *[F.lower(F.coalesce(T.strip_html(fields[name]), F.lit(""))).alias(column)
                                    for name, column in used.items()])
    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns]
    return texts.mapInArrow(found, ", ".join([*kinds, f"{id_column} bigint", *([f"spans {SPAN_TYPE}"] if with_spans else [])]))


def term_hits(docs: DataFrame, fields: Mapping[str, Column], compiled: CompiledRules, key: str) -> DataFrame:
    """``key, node, spans``: the leaf terms that occur in each document, and where.

    ``spans`` is filled for terms whose places matter.
    """
    return _scan(docs, fields, compiled, [key], "node", with_spans=True, with_groups=False)


def match(docs: DataFrame, fields: Mapping[str, Column], compiled: CompiledRules, key: str = "doc_key",
          with_spans: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Rule hits ``key, carry..., rule_id`` of documents against compiled rules, each pair once.

    ``fields`` names the texts that rules may be scoped to, ``carry`` more columns of ``docs`` that each
    hit shall have. ``with_spans`` adds the ``spans`` of the words that satisfied each rule.
    """
    columns = list(dict.fromkeys([key, *carry]))
    return _scan(docs, fields, compiled, columns, "rule_id", with_spans, with_groups=True)
