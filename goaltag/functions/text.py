"""Column expressions for the text analysis that rules are matched against.

Everything here is a built-in Spark expression, so it runs inside the JVM next to the Parquet
scan. The analysis is:

* markup removal: comments, script and style blocks, then any tag become one space; then the
  entities ``&lt; &gt; &quot; &#39; &nbsp;`` and, last, ``&amp;`` are decoded;
* lower-casing, then words as maximal runs of Unicode letters and digits, numbered from 0;
* blend tokens: a maximal run of letters, digits, ``-``, ``+`` and ``&`` that holds a word and
  one of those three characters is also a token, covering the positions of its words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters and digits. Those of ASCII stand first, as they are
# recognised much faster than by their Unicode category.
WORD_PATTERN = r"[a-z0-9\p{L}\p{N}]++"
# A blend chunk: a maximal run of letters, digits and the blend characters - + &.
CHUNK_PATTERN = r"[a-z0-9\p{L}\p{N}+&\-]++"
BLEND_CHARS_PATTERN = r"[+&\-]"

_COMMENT = r"(?s)<!--.*?-->"
_SCRIPT = r"(?is)<script\b.*?</script\s*>"
_STYLE = r"(?is)<style\b.*?</style\s*>"
_TAG = r"<[\p{L}/!][^>]*>"
# Entity decoding, applied in this order; '&amp;' goes last so '&amp;lt;' gives '&lt;'.
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\u00a0"),
             ("&amp;", "&"))


def strip_html(text: Column) -> Column:
    """Remove markup from a text column; null stays null, nothing else changes.

    Most texts hold neither a tag nor an entity and are passed on as they are.
    """
    plain = text
    for pattern in (_COMMENT, _SCRIPT, _STYLE, _TAG):
        plain = F.regexp_replace(plain, pattern, " ")
    plain = F.when(text.contains("<"), plain).otherwise(text)
    decoded = plain
    for entity, char in _ENTITIES:
        decoded = F.replace(decoded, F.lit(entity), F.lit(char))
    return F.when(text.contains("&"), decoded).otherwise(plain)


def present(text: Column) -> Column:
    """True when a text field is non-null and non-empty; whitespace counts as present."""
    return F.coalesce(F.length(text) > 0, F.lit(False))


def match_text(title: Column, abstract: Column) -> Column:
    """The text a patent is matched on: the title if non-empty, then a space and the abstract
    if non-empty. A missing title leaves the leading space; neither gives ''."""
    return F.concat(
        F.when(present(title), title).otherwise(F.lit("")),
        F.when(present(abstract), F.concat(F.lit(" "), abstract)).otherwise(F.lit("")),
    )


def words(text: Column) -> Column:
    """Array of the lower-cased words of an already stripped text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0)


def chunks(text: Column) -> Column:
    """Array of the lower-cased words and blend chunks of an already stripped text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(CHUNK_PATTERN), 0)


def vocabulary(text: Column) -> Column:
    """Array of the distinct words and blend tokens of an already stripped text."""
    blends = F.filter(chunks(text), lambda c: c.rlike(BLEND_CHARS_PATTERN) & c.rlike(WORD_PATTERN))
    return F.array_distinct(F.concat(words(text), blends))


def token_structs(text: Column, with_blends: bool = True) -> Column:
    """Array of ``struct(token, start, end)`` for an already stripped text.

    Words get ``start = end = position``. With ``with_blends`` every blend chunk adds one more
    element whose span runs from its first to its last word. The chunk and its word count ride
    on the chunk's first word, so positions come from a single pass without a running sum.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    if not with_blends:
        return F.transform(
            F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0),
            lambda w, i: F.struct(w.alias("token"), i.alias("start"), i.alias("end")),
        )
    per_word = F.flatten(F.transform(chunks(text), lambda c: _chunk_words(c)))
    return F.flatten(F.transform(per_word, lambda x, i: F.when(
        x["blend"].isNull(),
        F.array(F.struct(x["word"].alias("token"), i.alias("start"), i.alias("end"))),
    ).otherwise(F.array(
        F.struct(x["word"].alias("token"), i.alias("start"), i.alias("end")),
        F.struct(x["blend"].alias("token"), i.alias("start"), (i + x["n"] - 1).alias("end")),
    ))))


def _chunk_words(chunk: Column) -> Column:
    parts = F.regexp_extract_all(chunk, F.lit(WORD_PATTERN), 0)
    is_blend = chunk.rlike(BLEND_CHARS_PATTERN)
    return F.transform(parts, lambda w, j: F.struct(
        w.alias("word"),
        F.when((j == 0) & is_blend, chunk).alias("blend"),
        F.size(parts).alias("n"),
    ))
