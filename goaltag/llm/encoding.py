"""BPE encoding and decoding of whole texts, reusing the encodings of recurring chunks.

Most of a corpus repeats itself, so texts are cut where their content says so: after a word,
unless a rolling hash over it and the word before asks to go on. Equal passages are therefore
cut alike wherever they stand. Each chunk is encoded once per Python worker, which keeps the
encodings of recently used chunks; a document's ids are those of its chunks in order. Short
chunks recur most, so few joints are left closed.

A cut is only right if the tokenizer gives the same ids for both sides together. Each new
kind of joint (the white space and the characters on either side of it) is tried by encoding its two
chunks as one. Where the ids differ, joints of that kind are closed and the joined chunks
encoded again, until every joint left agrees. The result equals an encoding of the whole text.

Null texts count as empty and have no ids. Repeated rows are encoded alike. Other columns do
not take part. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.store import documents
from goaltag.llm.words import Slab, slabs, windows
from goaltag.session import ship_package

#: One joint in so many is left closed by the rolling hash.
LONGER_ONE_IN = 64
#: Chunks after which a worker forgets those not used since the last time it did so.
CACHE_CHUNKS = 350_000


class ChunkEncoder:
    """Encodes and decodes the texts of one worker."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, tuple[bytes, str]] = {}
        self.older: dict[bytes, tuple[bytes, str]] = {}
        self.joints: dict[int, bool] = {}
        self.gaps: dict[bytes, int] = {}  # numbers for white space of more than one byte

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(
            [t.decode("utf-8") for t in texts], add_special_tokens=False)]

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def _learn(self, chunks: set[bytes]) -> None:
        """Have the encodings of all ``chunks`` in ``known``."""
        if len(self.known) > CACHE_CHUNKS:
            self.known, self.older = {}, self.known
        missing = chunks - self.known.keys()
        again = missing & self.older.keys()
        self.known.update((c, self.older[c]) for c in again)
        new = list(missing - again)
        for chunk, ids in zip(new, self._ids(new)):
            self.known[chunk] = array("I", ids).tobytes(), self.decode(ids)

    def _cuts(self, slab: Slab, raw: bytes) -> np.ndarray:
        """Byte positions where the slab is cut: text edges and the ends of chosen words."""
        ends, starts, text = slab.ends, slab.starts, slab.text_of_word
        inner = np.flatnonzero(text[:-1] == text[1:])
        rolling = windows(slab.word_hashes(), 2)[inner]
        inner = inner[rolling % np.uint64(LONGER_ONE_IN) != 0]
        # A joint's kind: the byte before the white space, the white space, and the character after it.
        padded = np.append(slab.data, np.zeros(4, np.uint8)).astype(np.int64)
        after = starts[inner + 1]
        gap = padded[ends[inner]]
        for k in np.flatnonzero(after - ends[inner] > 1).tolist():
            gap[k] = self.gaps.setdefault(raw[ends[inner[k]]:after[k]], 256 + len(self.gaps))
        kind = padded[ends[inner] - 1] << 32 | gap << 40
        width = 1 + (padded[after] >= 0xC0) + (padded[after] >= 0xE0) + (padded[after] >= 0xF0)
        for k in range(4):
            kind |= np.where(k < width, padded[after + k], 0) << (8 * k)
        kinds, example, member = np.unique(kind, return_index=True, return_inverse=True)
        for k, at in zip(kinds.tolist(), inner[example].tolist()):
            if k not in self.joints:
                left, right = raw[starts[at]:ends[at]], raw[ends[at]:ends[at + 1]]
                one, two, both = self._ids([left, right, left + right])
                self.joints[k] = one + two == both
        agrees = np.array([self.joints[k] for k in kinds.tolist()], bool)
        return np.union1d(slab.offsets, ends[inner[agrees[member]]])

    def encode(self, slab: Slab) -> Iterator[tuple[bytes, str]]:
        """The ids (little-endian, 32 bits) and the decoded text of each text."""
        raw = slab.data.tobytes()
        cuts = self._cuts(slab, raw)
        edges = cuts.tolist()
        chunks = [raw[a:b] for a, b in zip(edges, edges[1:])]
        self._learn(set(chunks))
        pieces = [self.known[c] for c in chunks]
        rows = np.searchsorted(cuts, slab.offsets).tolist()
        for first, last in zip(rows, rows[1:]):
            own = pieces[first:last]
            ids = b"".join([p[0] for p in own])
            if self.tokenizer.decoder is None:  # then decoding puts spaces between tokens
                yield ids, " ".join([p[1] for p in own if p[0]])
            else:
                yield ids, self.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                 digests: bool = False) -> DataFrame:
    """One row per document: its id, n_tokens, ids (array of long) and decoded text.

    With ``digests``, ids_sha256 and decoded_sha256 stand in for the last two, so that
    encodings can be compared without moving them.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()  # travels with the tasks; executors need no copy

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for slab in slabs(batch["text"]):
                n, ids, texts = [], [], []
                for own, decoded in encoder.encode(slab):
                    n.append(len(own) // 4)
                    ids.append(sha256(own).hexdigest() if digests else np.frombuffer(own, "<u4").astype(np.int64))
                    texts.append(sha256(decoded.encode()).hexdigest() if digests else decoded)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(slab.row, slab.n), pa.array(n, pa.int64()),
                     pa.array(ids, pa.string() if digests else pa.list_(pa.int64())), pa.array(texts, pa.string())],
                    names)

    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    types = [kind, "long", "string" if digests else "array<long>", "string"]
    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(encoded, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
            .withColumnRenamed("id", id_column))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and decoded text of all ``documents``.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the TOKENIZER_DIR variable names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"), digests=True)
