"""Connected components of a graph given as an edge table, in a few rounds of grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goaltag.llm.store import saved


def _mirrored(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each neighbour of a node, and the node, to the smallest of them.

    ``larger_only`` ties just the neighbours above the node; otherwise ``edges`` must lead
    from each node down. The minimum is pre-aggregated and the join may be split by Spark,
    so a node with very many neighbours does not fill a task.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    tied = edges.join(least.hint("merge"), "a")  # both grow with the graph, so neither is broadcast
    if larger_only:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select("a", F.col("least").alias("b"))))
    return tied.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``edges`` (a, b); component_id is the smallest id.

    Alternates two star steps until the edges no longer change: then every node hangs
    directly below the smallest node of its component. An empty edge table gives an empty
    result; loops, repeated edges and nulls are ignored.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = saved(down.filter("a > b").distinct(), "edges")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        spread = _towards_smallest(_mirrored(current), larger_only=True)
        current = saved(_towards_smallest(spread, larger_only=False), "edges")
    roots = current.select("b").distinct()
    return (current.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionByName(roots.select(F.col("b").alias("id"), F.col("b").alias("component_id"))))
