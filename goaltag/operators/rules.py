"""Compile a rule table into node rows that the matcher joins against.

A rule table has at least ``rule_id bigint`` and ``text string``. Compiling it gives one row
per term or group of every accepted rule, plus one row per rejected rule carrying the reason.
The work runs on the executors with ``mapInPandas``; the matcher gathers the distinct nodes.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goaltag.functions.rule_syntax import RuleError, leaf_terms, parse_rule, tree_rows
from goaltag.functions.vocab import ENGLISH_STOP_WORDS
from goaltag.session import ship_package

NODE_SCHEMA = (
    "rule_id bigint, node_id bigint, parent_id bigint, depth int, child_idx int, kind string, "
    "value string, dist int, n_children int, field string, need_span boolean, shape bigint, "
    "height int, error string"
)
TERM_SCHEMA = "rule_id bigint, term string, kind string"

LEAF_KINDS = ("word", "prefix", "suffix", "infix")


@dataclass
class MatchOptions:
    """Text analysis options shared by rules and documents."""

    fields: tuple[str, ...] = ("doctext",)
    default_field: str = "doctext"
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    min_infix: int = 6


def _compile_batches(opts: MatchOptions):
    stop = frozenset(opts.stop_words)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows: list[dict] = []
            for rule_id, text in zip(pdf["rule_id"], pdf["text"]):
                rule_id = int(rule_id)
                try:
                    field, tree = parse_rule(text, opts.fields, opts.default_field, stop,
                                             opts.min_infix)
                    rows.extend(tree_rows(rule_id, field, tree))
                except RuleError as err:
                    rows.append({"rule_id": rule_id, "error": str(err)})
            cols = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
            out = pd.DataFrame(rows, columns=cols, dtype=object)  # whole numbers stay exact
            for col in ("node_id", "parent_id", "dist", "depth", "child_idx", "n_children",
                        "shape", "height"):
                out[col] = out[col].astype("Int64")
            for col in ("kind", "value", "field", "error"):
                out[col] = out[col].astype(object).where(out[col].notna(), None)
            out["need_span"] = out["need_span"].astype(object).where(out["need_span"].notna(), None)
            yield out

    return run


def _terms_batches(opts: MatchOptions):
    stop = frozenset(opts.stop_words)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rule_id, text in zip(pdf["rule_id"], pdf["text"]):
                try:
                    _, tree = parse_rule(text, opts.fields, opts.default_field, stop,
                                         opts.min_infix)
                except RuleError:
                    continue
                for term in leaf_terms(tree):
                    shown = {"word": "{}", "prefix": "{}*", "suffix": "*{}",
                             "infix": "*{}*"}[term.kind].format(term.value)
                    rows.append((int(rule_id), shown, term.kind))
            yield pd.DataFrame(rows, columns=["rule_id", "term", "kind"])

    return run


@dataclass
class Node:
    """A distinct term or group of the rules; ``parts`` are the shapes right below it, in order."""

    shape: int
    field: str
    kind: str
    value: str | None
    dist: int | None
    height: int
    need_span: bool
    parts: tuple[int, ...]


@dataclass
class CompiledRules:
    """Node rows of the accepted rules, and the rejected rules."""

    nodes: DataFrame
    rejected: DataFrame
    options: MatchOptions

    def graph(self, all_spans: bool = False) -> tuple[list[Node], list[tuple[int, int]]]:
        """The distinct nodes, lowest first, and the ``rule_id, shape`` of each whole rule.

        ``all_spans`` asks for the spans of every node, not only of those whose places matter.
        """
        rows = self.nodes.orderBy("rule_id", "node_id").collect()
        parts, spans = defaultdict(list), defaultdict(bool)
        for row in rows:  # parts of a group come in the order of their places in it
            parts[row["rule_id"], row["parent_id"]].append(row["shape"])
            spans[row["shape"]] |= all_spans or row["need_span"]
        nodes = {row["shape"]: Node(*(row[c] for c in ("shape", "field", "kind", "value", "dist", "height")),
                                    spans[row["shape"]], tuple(parts.get((row["rule_id"], row["node_id"]), ())))
                 for row in rows}
        return (sorted(nodes.values(), key=lambda node: node.height),
                [(row["rule_id"], row["shape"]) for row in rows if row["depth"] == 0])


def compile_rules(rules: DataFrame, options: MatchOptions | None = None) -> CompiledRules:
    """Parse and validate every rule once; the result is cached for reuse by every match."""
    opts = options or MatchOptions()
    ship_package(rules.sparkSession)
    compiled = (rules.select(F.col("rule_id").cast("bigint"), F.col("text").cast("string"))
                .mapInPandas(_compile_batches(opts), NODE_SCHEMA)
                .cache())
    nodes = compiled.filter(F.col("error").isNull()).drop("error")
    rejected = compiled.filter(F.col("error").isNotNull()).select("rule_id", "error")
    return CompiledRules(nodes, rejected, opts)


def rule_terms(rules: DataFrame, options: MatchOptions | None = None) -> DataFrame:
    """Distinct analysed leaf terms of each accepted rule with their kind."""
    opts = options or MatchOptions()
    ship_package(rules.sparkSession)
    return (rules.select(F.col("rule_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(_terms_batches(opts), TERM_SCHEMA))
