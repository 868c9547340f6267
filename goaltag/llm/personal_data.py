"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Plain patterns find the certain cases (the base spans), which always count. They miss some:
two card numbers side by side, say, read as one long number and fail its check. For those,
looser patterns and the parts of failed matches propose candidates, and four labelers vote on
each: a regular expression for its form, a gazetteer of known prefixes and domains, the words
before it, and the characters around it. Nobody marked the truth, so expectation-maximisation
estimates how reliable each labeler is from how often they agree over the whole corpus. The
resulting probabilities train a logistic span classifier, and candidates that it accepts are
added to the base spans.

The corpus is summarised as counts of vote patterns, at most ``4 * 3 ** 4`` numbers, so the
models are fitted on the driver whatever its size. Spans are counted in characters, ends
exclusive. Null texts count as empty and stay null when redacted. Repeated rows give the same
spans. Other columns do not take part. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.llm.store import documents
from goaltag.session import ship_package

Span = tuple[int, int, int]  # start, kind, end

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: Probability from which a candidate is added.
ACCEPT = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_CANDIDATES = {
    EMAIL: re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}"
                      r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){1,8}"),
    IP: re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    CARD: re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"),
    PHONE: re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
#: Card numbers as issuers print them. Any other run of groups in a table of numbers may pass the check by chance.
_PRINTED = re.compile(r"(?=[3-6]|2[2-7])(?:[0-9]+|[0-9]{4}([ -])(?:[0-9]{4}\1)*[0-9]{1,4}"
                      r"|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}|[0-9]{6}[ -][0-9]{13})")
_DOMAINS = frozenset("com org net edu gov int info io de fr es it nl uk eu us ca au jp br in ch at".split())
_BEFORE = {
    EMAIL: re.compile(r"\b(?:e-?mail|contact|write|reach)\b", re.I),
    IP: re.compile(r"\b(?:ip|host|server|address|addr)\b", re.I),
    CARD: re.compile(r"\b(?:card|visa|mastercard|amex|credit|payment)\b", re.I),
    PHONE: re.compile(r"\b(?:phone|tel|call|mobile|fax|contact)\b", re.I),
}
_UNLIKE = re.compile(r"\b(?:version|isbn|issn|section|licen[sc]e|order|invoice|doi|figure|table)\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    own, doubled = digits[::-2], digits[-2::-2]
    return (sum(map(int, own)) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        floor = host.end() if host else at + 1
        if host:
            yield start, EMAIL, floor
        at = text.find("@", floor)


def _octets(address: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in address.split(".")))


def _numbers_from(text: str) -> int | None:
    """A place shortly before the first digit; most texts have none and need no further search."""
    first = _DIGIT.search(text)
    return first and max(0, first.start() - 4)


def base_spans(text: str) -> list[Span]:
    """The certain cases, in order."""
    found, begin = list(_emails(text)), _numbers_from(text)
    if begin is None:
        return found
    found += [(m.start(), IP, m.end()) for m in _IP.finditer(text, begin) if _octets(m[0])]
    for m in _CARD.finditer(text, begin):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), CARD, m.end()))
    for m in _PHONE.finditer(text, begin):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), PHONE, m.end()))
    return sorted(found)


def _sign(yes: bool, no: bool) -> int:
    return int(yes) - int(no)


def _votes(text: str, start: int, kind: int, end: int) -> tuple[int, int, int, int]:
    """Each labeler's vote on a candidate: 1 for, -1 against, 0 none."""
    value, before = text[start:end], text[max(0, start - 40):start]
    digits = _NOT_DIGIT.sub("", value)
    if kind == EMAIL:
        form, known = "@" in value, re.split(r"[.) \]]+", value.lower())[-1] in _DOMAINS
    elif kind == IP:
        form, known = not re.search(r"\b0[0-9]", value), 0 < int(value.split(".")[0]) < 224
    elif kind == CARD:
        form, known = len(set(_DIGIT.sub("", value))) < 2, digits[0] in "3456"
    else:
        form, known = value[0] == "+", digits[0] != "0"
    context = _sign(bool(_BEFORE[kind].search(before)), bool(_UNLIKE.search(before)))
    around = text[start - 1:start] + text[end:end + 1]
    return _sign(form, not form), _sign(known, False), context, _sign(not re.search(r"[\w.-]", around[:2]), bool(re.search(r"\w", around)))


def _cards(text: str, begin: int) -> Iterator[tuple[int, int]]:
    """Numbers of 14 to 19 digits that pass the check, cut out of longer ones where those fail."""
    for m in _CARD.finditer(text, begin):
        if m.end() - m.start() < 14:
            continue
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.span()
            continue
        groups = [g.span() for g in _DIGITS.finditer(text, *m.span())]
        for k, (start, _) in enumerate(groups):
            n = 0
            for first, end in groups[k:k + 5]:  # no printed number has more groups
                n += end - first
                if (14 <= n <= 19 and _PRINTED.fullmatch(text, start, end)
                        and luhn(_NOT_DIGIT.sub("", text[start:end]))):
                    yield start, end


def _phones(text: str, begin: int) -> Iterator[tuple[int, int]]:
    """International numbers of 10 to 15 digits, cut out of longer ones; the longest first."""
    for m in _PHONE.finditer(text, begin):
        ends, n = [], 0
        for g in _DIGITS.finditer(text, *m.span()):
            n += g.end() - g.start()
            if 10 <= n <= 15:
                ends.append(g.end())
        yield from ((m.start(), end) for end in (ends[::-1] if n > 15 else ends[-1:]))


def _places(text: str) -> Iterator[Span]:
    """Places of the candidates; those that a pattern finds come before the parts of failed matches."""
    begin = _numbers_from(text)
    for kind, pattern in _CANDIDATES.items():
        if begin is None if kind != EMAIL else not ("@" in text or "(at)" in text or "[at]" in text):
            continue
        found = {m.span(): None for m in pattern.finditer(text, 0 if kind == EMAIL else begin)
                 if not (kind == IP and not _octets(m[0]) or kind == CARD and not luhn(_NOT_DIGIT.sub("", m[0])))}
        if kind in (CARD, PHONE):
            found |= dict.fromkeys((_cards if kind == CARD else _phones)(text, begin))
        yield from ((start, kind, end) for start, end in found)


def candidates(text: str) -> Iterator[tuple[Span, int]]:
    """Loosely matched spans with the code of their votes, by kind and most votes first; impossible numbers are left out."""
    found = [(place, _votes(text, *place)) for place in _places(text)]
    for place, votes in sorted(found, key=lambda x: (x[0][1], -sum(x[1]))):
        code = place[1]
        for vote in votes:
            code = 3 * code + vote + 1
        yield place, code


N_PATTERNS = len(KINDS) * 3 ** 4


def _pattern_votes() -> np.ndarray:
    """Votes (-1, 0, 1) of each pattern code, one column per labeler."""
    codes = np.arange(N_PATTERNS)
    return np.stack([codes // 3 ** k % 3 - 1 for k in (3, 2, 1, 0)], axis=1)


def label_model(counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a candidate is genuine, by vote pattern, from expectation-maximisation.

    Labelers are taken to err independently. They start as better than chance, which settles
    which of the two classes is the genuine one.
    """
    votes = _pattern_votes()
    genuine = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        odds = np.log((counts @ genuine + 1) / (counts @ (1 - genuine) + 1))
        score = np.full(N_PATTERNS, odds)
        for labeler in votes.T:
            for vote in (-1, 0, 1):
                cast = labeler == vote
                share = [(counts[cast] @ weight[cast] + 0.5 + 0.5 * (vote == sign)) / (counts @ weight + 2)
                         for sign, weight in ((1, genuine), (-1, 1 - genuine))]
                score[cast] += np.log(share[0] / share[1])
        genuine = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return genuine


def train_span_classifier(counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Acceptance by vote pattern: logistic regression on the label model's probabilities."""
    target, votes = label_model(counts), _pattern_votes()
    kind = np.arange(N_PATTERNS) // 3 ** 4
    features = np.column_stack([votes > 0, votes < 0, kind[:, None] == np.arange(len(KINDS))]).astype(float)
    weight = (counts + 1e-3) / (counts + 1e-3).sum()
    parameters = np.zeros(features.shape[1])
    for _ in range(steps):  # Newton steps with a light penalty
        p = 1 / (1 + np.exp(-features @ parameters))
        slope = features.T @ (weight * (p - target)) + 1e-4 * parameters
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(len(parameters))
        step = np.linalg.solve(curve, slope)
        parameters -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return 1 / (1 + np.exp(-features @ parameters)) >= ACCEPT


def all_spans(text: str, accepted: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Base spans, and those with the accepted candidates that lie clear of them and each other."""
    base = base_spans(text)
    spans = list(base)
    taken = sorted((start, end) for start, _, end in base)
    for (start, kind, end), code in candidates(text):
        place = bisect_right(taken, (start, end))
        clear = ((place == 0 or taken[place - 1][1] <= start)
                 and (place == len(taken) or taken[place][0] >= end))
        if accepted[code] and clear:
            taken.insert(place, (start, end))
            spans.append((start, kind, end))
    return base, sorted(spans)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _redacted(text: str, spans: list[Span]) -> str:
    pieces, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            pieces += text[at:start], f"<{KINDS[kind]}>"
        at = max(at, end)
    return "".join(pieces) + text[at:]


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[int] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(code for _, code in candidates(text.as_py() or ""))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                     ["pattern", "n"])


def fit_spans(texts: DataFrame) -> np.ndarray:
    """Which vote patterns to accept, learned from all ``texts`` (one column, ``text``)."""
    ship_package(texts.sparkSession)
    counts = np.zeros(N_PATTERNS)
    rows = texts.mapInArrow(_pattern_counts, "pattern long, n long").groupBy("pattern").agg(F.sum("n"))
    for pattern, n in rows.collect():  # at most N_PATTERNS rows
        counts[pattern] = n
    return train_span_classifier(counts)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, counts by kind, base spans and all spans."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    accepted = fit_spans(rows.select("text"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [all_spans(text.as_py() or "", accepted) for text in batch["text"]]
            counts = [pa.array([sum(kind == k for _, kind, _ in base) for base, _ in both], pa.int64())
                      for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *counts, *(pa.array([_listed(x[k]) for x in both], pa.string()) for k in (0, 1))],
                ["id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    columns = ", ".join(f"n_{k} long" for k in KINDS)
    return (rows.mapInArrow(found, f"id {kind}, {columns}, base_spans string, spans string")
            .withColumnRenamed("id", id_column))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of its text replaced by the span's kind in angle brackets."""
    accepted = fit_spans(docs.select(F.col(text).alias("text")))
    place = docs.columns.index(text)

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(place)]
            clean = [t and _redacted(t, all_spans(t, accepted)[1]) for t in texts]
            yield batch.set_column(place, text, pa.array(clean, pa.string()))

    return docs.mapInArrow(redacted, docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all ``documents``."""
    return (find_personal_data(documents(spark, data_dir))
            .withColumn("base_sha256", F.sha2(F.col("base_spans").cast("binary"), 256)).drop("base_spans"))
