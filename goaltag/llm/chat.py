r"""Chat formatting that can be read back exactly.

A turn is written as ``### role: text </turn>`` and a newline. The marks ``###`` and
``</turn>`` may also occur in what people write. So every turn is parsed again right after it
is rendered, by a deterministic grammar, and compared with its source. If they differ, more of
the text is escaped with backslashes and the turn is rendered again, until both are identical;
most texts need no escape at all. Each turn of the trained role comes with the range of its
characters that a loss mask covers: the text as written, escapes included, but none of the marks.

Turns are rendered one by one where they are read. Only to read whole conversations back are
turns brought together, sorted, and then streamed, so a conversation of any length takes
little memory. Null roles and texts count as empty, and null conversation ids as one
conversation. Turns without a number come first, and turns with the same number are ordered
by role and text; repeated rows are repeated turns. Other columns do not take part. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goaltag.session import ship_package

LOSS_ROLE = "assistant"
#: What follows the text of a turn.
_END = " </turn>\n"

_TURN = re.compile(
    r"### ((?:[^\\:<#]|\\[\\:<#])*+): "                                # role
    r"((?:[^\\<#]++|(?>\\[\\<#]|\\)|<(?!/turn>)|#(?!##))*+)</turn>\n")  # text
_ESCAPED = re.compile(r"\\([\\:<#])")
_ESCAPED_IN_TEXT = re.compile(r"\\([\\<#])")
_MARKS = re.compile(r"#(?=##)|<(?=/turn>)")


def _escapes(text: str) -> Iterator[str]:
    """The text with more and more escapes; the last form can always be read back."""
    yield text
    yield _MARKS.sub(r"\\\g<0>", text)
    yield re.sub(r"[\\<#]", r"\\\g<0>", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn; raises ValueError if ``formatted`` is not well formed."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn or not turn[2].endswith(" "):
            raise ValueError(f"no turn at character {at}")
        turns.append((_ESCAPED.sub(r"\1", turn[1]), unescaped(turn[2][:-1])))
        at = turn.end()
    return turns


def _head(role: str) -> str:
    """What precedes the text of a turn."""
    return "### " + re.sub(r"[\\:<#]", r"\\\g<0>", role) + ": "


def unescaped(text: str) -> str:
    """What a whole text between its marks says."""
    return _ESCAPED_IN_TEXT.sub(r"\1", text)


def render(role: str, text: str) -> str:
    """A turn that ``parse`` reads back as it was."""
    head = _head(role)
    for body in _escapes(text):
        formatted = head + body + _END
        try:
            if parse(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            pass
    raise AssertionError("fully escaped text could not be read back")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as (conv_id, turn, formatted, loss_start, loss_end).

    Joined in order, the formatted turns are the training text. The characters of a turn from
    ``loss_start`` up to ``loss_end`` are trained on; both are null where none are.
    """
    ship_package(turns.sparkSession)
    start = len(_head(LOSS_ROLE))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch[c].to_pylist() for c in ("role", "text"))
            written = list(map(render, roles, texts))
            trained = [r == LOSS_ROLE for r in roles]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(written, pa.string()),
                 pa.array([start if t else None for t in trained], pa.int64()),
                 pa.array([len(w) - len(_END) if t else None for w, t in zip(written, trained)], pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    kind = dict(turns.dtypes)
    return (turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
            .mapInArrow(formatted, f"conv_id {kind['conv_id']}, turn {kind['turn']}, formatted string, "
                                   "loss_start long, loss_end long"))


class _Reader:
    """What one conversation says, read back turn by turn."""

    def __init__(self, conv_id: object):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = sha256(), sha256()

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        self.formatted_chars += len(formatted)
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            trained = unescaped(formatted[loss_start:loss_end])
            self.loss_chars += len(trained)
            self.loss.update(trained.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, from its formatted turns: counts, and digests of what they say."""
    kind = dict(formatted.dtypes)["conv_id"]
    schema = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, names = None, [c.split()[0] for c in schema.split(", ")]

        def made(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            done, id_type = [], batch["conv_id"].type
            columns = (batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, *turn in zip(*columns):
                if reader is None or conv_id != reader.conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(conv_id)
                reader.add(*turn)
            if done:
                yield made(done, id_type)
        if reader:
            yield made([reader.row()], id_type)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(read, schema))
