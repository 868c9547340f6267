"""The language model against plain counts, and on documents it has not learned from."""

from __future__ import annotations

from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from goaltag.llm import language_model
from goaltag.llm.elias_fano import EliasFano
from tests.llm.made_up import WORD, by_id, documents, texts


@pytest.mark.parametrize("n,top", [(0, 9), (1, 2**64 - 1), (70, 500), (1000, 2**64 - 1), (1000, 3000), (5000, 2**50)])
def test_sequences_equal_a_sorted_array(n, top):
    draw = np.random.default_rng(n)
    values = np.sort(draw.integers(0, top, n, np.uint64, endpoint=True))
    coded = EliasFano(values)
    assert (coded[np.arange(n)] == values).all()
    wanted = np.append(values, draw.integers(0, top, 300, np.uint64, endpoint=True))
    assert (coded.successor(wanted) == np.searchsorted(values, wanted)).all()
    assert ((coded.find(wanted) >= 0) == np.isin(wanted, values)).all()


def _tokens(text: str | None) -> list[str | None]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lower), None]


@pytest.mark.parametrize("shard_tokens", [language_model.SHARD_TOKENS, 2000])
def test_scores_equal_plain_counts(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)  # with 2000, "ab" and the end are frequent
    rows = [_tokens(t) for t in texts()]
    train = [r for k, r in enumerate(rows) if k % 4]
    words = Counter(w for r in train for w in r)
    pairs = Counter(p for r in train for p in zip([None, *r], r))
    whole, distinct = sum(words.values()), len(words)
    found = by_id(language_model.score_texts(documents(spark), F.col("doc_id") % 4 != 0),
                  "n_tokens", "n_known", "train_tokens", "unigram_score", "score")

    def share(word):
        return (words[word] + 0.5) / (whole + 0.5 * (distinct + 1))

    assert len(found) == len(rows)
    prior = language_model.PRIOR
    for k, own in enumerate(rows):
        assert found[k][:3] == (len(own), sum(words[w] > 0 for w in own), whole)
        assert isclose(found[k][3], sum(log10(share(w)) for w in own), rel_tol=1e-9)
        score = sum(log10((pairs[v, w] + prior * share(w)) / (words[v] + prior)) for v, w in zip([None, *own], own))
        assert isclose(found[k][4], score, rel_tol=1e-3, abs_tol=1e-3)


def test_odd_tables(spark):
    nothing = F.lit(False)
    assert language_model.score_texts(documents(spark, []), nothing).count() == 0
    assert by_id(language_model.score_texts(documents(spark, ["a b", None]), nothing), "n_tokens", "n_known", "train_tokens") \
        == {0: (3, 0, 0), 1: (1, 0, 0)}
    twice = documents(spark, ["a"]).union(documents(spark, ["b"])).withColumn("doc_id", F.lit(None).cast("long"))
    assert by_id(language_model.score_texts(twice, F.lit(True)), "n_tokens") == {None: (4,)}


def test_pairs_help_on_held_out_documents(spark, data_root):
    scored = language_model.scored_documents(spark, f"{data_root}/sf0.1").filter("held_out")
    sums = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert sums[0] < sums[1] < 0
