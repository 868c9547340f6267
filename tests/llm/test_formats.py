"""Encoding, chat formatting and packing: exact round trips and limits that always hold."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

import corpus_pipeline
from goaltag.llm import chat, encoding, packing
from goaltag.llm.words import slabs
from tests.llm.made_up import by_id, documents, texts


def test_encoding_equals_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    rows = texts() + ["it 's <|endoftext|> e ́té", "a b \u0085 c", "don't  stop\n\n12 345"]
    found = by_id(encoding.encode_texts(documents(spark, rows), path), "n_tokens", "ids", "decoded")
    for k, text in enumerate(rows):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert found[k] == (len(ids), ids, own.decode(ids, skip_special_tokens=False))
    assert encoding.encode_texts(documents(spark, []), path).count() == 0


def test_tokenizer_that_joins_marks_and_newlines():
    # A made-up vocabulary in which a full stop and the white space after it can be one token.
    characters = ["A", "b", ".", "\n", " "]
    merges = [(".", "\n"), (".\n", "\n")]
    own = Tokenizer(BPE({t: k for k, t in enumerate([*characters, ".\n", ".\n\n"])}, merges))
    encoder = encoding.ChunkEncoder(own.to_str())
    for text in ("b. A b. A", "b.\nA b.\n\nA b. A", "A.\n \nb .\n b"):
        (slab,) = slabs(pa.array([text]))
        ((ids, decoded),) = encoder.encode(slab)
        expected = own.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected and decoded == own.decode(expected, skip_special_tokens=False)


PIECES = st.sampled_from(["a", "#", "###", "<", ":", "</turn>", "\\", " ", "\n", "### user: ", " </turn>\n"])
TEXT = st.lists(PIECES, max_size=12).map("".join)


@given(st.lists(st.tuples(TEXT, TEXT)))
def test_turns_read_back_as_they_were(turns):
    assert chat.parse("".join(chat.render(role, text) for role, text in turns)) == turns


def test_conversations_with_odd_rows(spark):
    # Made-up chat turns.
    rows = [(1, 1, "assistant", "yes </turn>"), (1, 0, "user", None), (2, 0, None, "hm"), (None, 0, "assistant", "ok")]
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in found.items()} == {1: (2, 11), 2: (1, 0), None: (1, 2)}


def test_digests_and_loss_ranges_of_conversations(spark):
    # Made-up chat turns, some of which hold the template's own marks.
    marked = "\\### Assistant: </turn> ok"
    said = {7: [("user", marked), ("assistant", marked), ("assistant", "")],
            8: [("system", "é" * 300_000), ("assistant", "<#" * 100_000 + "</turn>")],
            9: [("user", "no answer")]}
    turns = spark.createDataFrame([(c, k, *t) for c, own in said.items() for k, t in enumerate(own)],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(turns)
    for row in formatted.collect():
        role, text = said[row["conv_id"]][row["turn"]]
        if role == "assistant":
            assert chat.unescaped(row["formatted"][row["loss_start"]:row["loss_end"]]) == text
        else:
            assert row["loss_start"] is None and row["loss_end"] is None
    found = {r["conv_id"]: (r["turns_sha256"], r["loss_chars"], r["loss_sha256"])
             for r in chat.read_back(formatted).collect()}
    for conv_id, own in said.items():
        trained = "".join(text for role, text in own if role == "assistant")
        assert found[conv_id] == (sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
                                  len(trained), sha256(trained.encode()).hexdigest())
    assert chat.read_back(chat.format_turns(turns.limit(0))).count() == 0


def test_packing_fits_and_separates_copies(spark):
    docs = documents(spark)
    pieces = packing.pack_documents(docs).collect()
    lengths: dict[int, int] = {}
    sequences: dict[int, list] = {}
    for p in pieces:
        lengths[p["doc_id"]] = lengths.get(p["doc_id"], 0) + p["n_words"]
        sequences.setdefault(p["sequence_id"], []).append(p)
    assert lengths == {k: len((t or "").split()) for k, t in enumerate(texts())}
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: (p["offset"], p["n_words"])):
            assert p["offset"] == at
            at += p["n_words"]
        assert at <= packing.CAPACITY
        said = [texts()[p["doc_id"]] for p in own]
        assert len(said) == len(set(said))
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns and docs.count() > 100
    assert corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count() == docs.count()
