"""Comparing all rows that share a key, in blocks that a task can hold.

A group of similar rows has about as many pairs as the square of its size. None of them leaves
a task here: it returns the links of a spanning forest, at most one per row, which is all that
connected components need. A row that has been tied to others is not compared with them again,
so a group whose members are all alike costs little more than reading it.

A key with more rows than a block may hold is dealt into random parts, twice over with different
parts. That ties up groups whose members are mostly alike. Where a key still holds several groups,
its rows are posted under finer keys that linked rows must share, and only those that meet there
and are not tied yet are compared. Without finer keys, or where one of them exceeds a block in its
turn, every pair of parts is compared, so that no link between two groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goaltag.llm.components import components
from goaltag.llm.store import saved


class OpenSets:
    """Sets of hashes, compared with a shrinking selection of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets], np.int64)
        values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        distinct, codes = np.unique(values, return_inverse=True)
        self._sets = np.split(codes, np.cumsum(self.sizes)[:-1]) if sets else []
        self._marks = np.zeros(len(distinct), np.int32)
        self._open, self._codes = np.arange(len(sets)), codes

    def shared(self, row: int, others: np.ndarray) -> np.ndarray:
        """Elements that each of ``others`` has in common with ``row``.

        ``others`` is sorted, not empty, and part of the ``others`` of the call before.
        """
        if len(others) < len(self._open):
            stay = np.isin(self._open, others, assume_unique=True)
            self._codes = self._codes[np.repeat(stay, self.sizes[self._open])]
            self._open = others
        self._marks[self._sets[row]] = 1
        starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        both = np.add.reduceat(self._marks[self._codes], starts)
        self._marks[self._sets[row]] = 0
        return both


def forest(ids: pa.ChunkedArray, similar: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """Links (a, b) that tie up the connected groups of rows.

    ``similar(row, others)`` tells which of the other rows are linked with a row.
    """
    tied, roots = [], []
    others = np.arange(len(ids))
    while len(others) > 1:
        root, others = others[0], others[1:]
        waiting = [root]
        while waiting and len(others):
            hit = similar(waiting.pop(), others)
            if hit.any():
                found, others = others[hit], others[~hit]
                waiting.extend(found)
                tied.append(found)
                roots.append(np.full(len(found), root))
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (roots, tied))
    return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})


def _open_keys(placed: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of divided keys that still hold several groups, each with its ``group``."""
    grouped = (placed.filter("parts > 1").join(components(links).hint("merge"), "id", "left")
               .withColumn("group", F.coalesce("component_id", "id")).drop("component_id"))
    return grouped.join(_several_groups(grouped, "key").hint("merge"), "key")


def _several_groups(grouped: DataFrame, *keys: str) -> DataFrame:
    return (grouped.groupBy(*keys).agg(F.min("group").alias("lo"), F.max("group").alias("hi"))
            .filter("lo < hi").select(*keys))


def distinct_postings(posted: DataFrame, key: str) -> DataFrame:
    """The rows of ``posted`` (id, key) whose key has several members, one key of those with the same members."""
    members = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members_{k}") for k in range(2)]
    per_key = posted.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *members).filter("n > 1")
    chosen = per_key.groupBy("n", "members_0", "members_1").agg(F.min(key).alias(key))
    return posted.join(chosen.select(key).hint("merge"), key)


def tying_links(members: DataFrame, contents: DataFrame, compare: Callable[[pa.Table], pa.Table],
                block: int, finer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Links (a, b) that tie up all linked rows with a common key.

    ``members`` (key, id, size) says who is compared with whom, ``contents`` (id, ...) holds what
    ``compare`` needs to link the rows of one block, and ``block`` is the size that a block may have.
    ``finer`` gives (id, value) for some rows of ``contents``, so that any two linked ones share a value.
    """
    kind = members.schema["id"].dataType.simpleString()
    parts = F.ceil(F.sum("size") / block).cast("int")
    per_key = members.groupBy("key").agg(parts.alias("parts"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    placed = saved(members.join(per_key.hint("merge"), "key").select("key", "id", "size", "parts"), "members")

    def part(turn: int) -> F.Column:
        return F.pmod(F.xxhash64("id", "key", F.lit(turn)), F.col("parts")).cast("int")

    def linked(blocks: DataFrame) -> DataFrame:
        # Both sides grow with the documents, so neither is broadcast.
        dealt = blocks.hint("merge").join(contents, "id").groupBy("key", "low", "high")
        return saved(dealt.applyInArrow(compare, f"a {kind}, b {kind}"), "links")

    found = linked(placed.select("key", "id", part(0).alias("low"), part(0).alias("high")))
    divided = placed.filter("parts > 1")
    if divided.isEmpty():
        return found
    found = found.unionByName(linked(divided.select("key", "id", part(1).alias("low"), part(1).alias("high"))))
    still_open = saved(_open_keys(placed, found), "open-members")
    if finer:
        if still_open.isEmpty():
            return found
        values = finer(contents.join(still_open.select("id").distinct().hint("merge"), "id", "left_semi"))
        posted = saved(still_open.join(values.hint("merge"), "id").select(
            "id", "size", "group", F.xxhash64("key", "value").alias("key")), "finer-members")
        untied = posted.join(_several_groups(posted, "key").hint("merge"), "key")
        return found.unionByName(tying_links(distinct_postings(untied, "key").select("key", "id", "size"),
                                             contents, compare, block))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = still_open.select("key", "id", part(0).alias("own"), other.alias("other")).filter("own <> other")
    return found.unionByName(linked(pairs.select("key", "id", F.least("own", "other").alias("low"),
                                                 F.greatest("own", "other").alias("high"))))
