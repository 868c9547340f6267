"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

from hashlib import sha256

import duckdb
from pyspark.sql import functions as F

from goaltag.llm import components, exact_copies, near_copies, repeated_passages
from goaltag.llm.blocks import distinct_postings
from goaltag.llm.store import saved
from tests.llm.made_up import WORD, by_id, documents, texts


def test_exact_copies_equal_the_reference_sql(spark, small_dir):
    found = {tuple(r) for r in exact_copies.exact_copies(spark, small_dir).collect()}
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert found == set(duckdb.sql(exact_copies.EXACT_COPIES_SQL).fetchall())


def test_exact_copies_of_odd_rows(spark):
    rows = texts()
    found = by_id(exact_copies.mark_copies(documents(spark)), "keep_id", "group_size", "kept", "text_sha256")
    same: dict[str, list[int]] = {}
    for k, text in enumerate(rows):
        same.setdefault(text or "", []).append(k)
    assert found == {k: (ids[-1], len(ids), k == ids[-1], sha256(text.encode()).hexdigest())
                     for text, ids in same.items() for k in ids}
    kept = exact_copies.drop_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(ids[-1] for ids in same.values())


def test_one_of_rows_that_repeat_id_and_text_stays(spark):
    repeated = documents(spark, ["same"]).union(documents(spark, ["same"]))
    assert exact_copies.drop_copies(repeated).count() == 1


def _shingles(text: str | None) -> set:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _check_near_copies(spark, rows):
    sets = [_shingles(t) for t in rows]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = by_id(near_copies.near_copy_groups(documents(spark, rows)), "n_shingles", "component_id", "kept")
    assert found == {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(sets))}
    return root


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    signed = saved(near_copies.signatures(documents(spark).select(F.col("doc_id").alias("id"), "text"))
                   .filter("n_shingles > 0"), "signed")
    posted = near_copies.postings(signed)
    for frame in (posted, distinct_postings(saved(posted, "posted"), "value")):
        assert frame.count() > 0
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()


def test_links_are_not_broadcast_to_find_components(spark):
    edges = saved(spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "a long, b long"), "edges")
    step = components._towards_smallest(edges, larger_only=False)
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in components.components(edges).collect()} == {(k, 1) for k in range(1, 5)}


def test_near_copies_equal_brute_force(spark):
    root = _check_near_copies(spark, texts())
    kept = near_copies.drop_near_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 4000)
    words = [f"v{k}" for k in range(100)]
    close = [" ".join(words[:k] + ["other"] + words[k + 1:]) for k in range(60)]
    # Each has about 0.6 of its shingles in common with the rest, too few for a link.
    apart = [" ".join(w if at % 20 else f"x{k}-{at}" for at, w in enumerate(words, k)) for k in range(20)]
    chain = [" ".join(f"c{k}" for k in range(8 * n, 8 * n + 100)) for n in range(20)]
    _check_near_copies(spark, close + apart + chain)


def test_postings_of_a_chain_grow_with_its_length(spark):
    def posted(n):
        chain = [" ".join(f"c{k}" for k in range(8 * at, 8 * at + 100)) for at in range(n)]
        values = near_copies.rarest_shingles(documents(spark, chain).selectExpr("doc_id AS id", "text"))
        return distinct_postings(values, "value").count()

    assert 0 < posted(80) <= 2.5 * posted(40)


def test_repeated_passages_equal_brute_force(spark):
    first: dict[tuple, int] = {}
    expected = {}
    for k, text in enumerate(texts()):
        words, cut = WORD.findall(text or ""), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), k) < k:
                cut |= set(range(at, at + 13))
        expected[k] = len(words), len(cut), " ".join(w for at, w in enumerate(words) if at not in cut)
    found = repeated_passages.remove_repeated_passages(documents(spark))
    assert by_id(found, "n_words", "n_removed", "kept_text") == expected
    assert any(n for _, n, _ in expected.values())


def test_empty_tables(spark):
    empty = documents(spark, [])
    for result in (exact_copies.mark_copies(empty), exact_copies.drop_copies(empty),
                   near_copies.near_copy_groups(empty), near_copies.drop_near_copies(empty),
                   repeated_passages.remove_repeated_passages(empty)):
        assert result.count() == 0


def test_texts_that_differ_in_one_similar_word_stay(spark):
    # The first 32 bits of these two words' hashes are equal.
    around = [f"c{k}" for k in range(12)]
    rows = [" ".join([*around[:at], word, *around[at:]]) for at in (0, 6, 12) for word in ("n40771", "n389300")]
    assert all(n == 0 for n, in by_id(repeated_passages.remove_repeated_passages(documents(spark, rows)), "n_removed").values())
