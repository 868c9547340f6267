"""Corpus text analysis as DataFrame transforms: markup removal, words, blends, stop words."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.functions.vocab import ENGLISH_STOP_WORDS


def tokenize(docs: DataFrame, key: str | Sequence[str], text: Column) -> DataFrame:
    """One row per word: ``key..., pos, token``; markup is stripped first, no blends."""
    keys = [key] if isinstance(key, str) else list(key)
    return (docs.select(*keys, F.posexplode(T.words(T.strip_html(text))).alias("pos", "token"))
            .withColumn("pos", F.col("pos").cast("int")))


def blend_tokens(docs: DataFrame, key: str | Sequence[str], text: Column) -> DataFrame:
    """Words plus whole blend chunks: ``key..., start_pos, end_pos, token``."""
    keys = [key] if isinstance(key, str) else list(key)
    return (docs.select(*keys, F.inline(T.token_structs(T.strip_html(text))))
            .select(*keys, F.col("start").alias("start_pos"), F.col("end").alias("end_pos"),
                    "token"))


def remove_stopwords(tokens: DataFrame, column: str = "token",
                     stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Drop stop-word rows; other rows keep their positions, so gaps remain."""
    return tokens.filter(~F.col(column).isin(*stop_words))


def field_tokens(docs: DataFrame, keys: Sequence[str], fields: Mapping[str, Column],
                 stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Positioned match tokens of one or more text fields, stop words removed.

    Output: ``keys..., field, token, start, end``. Each field is stripped of markup and
    analysed on its own, so positions restart at 0 in each field.
    """
    per_field = F.array(*[
        F.struct(F.lit(name).alias("field"), T.token_structs(T.strip_html(col)).alias("toks"))
        for name, col in fields.items()
    ])
    flat = F.flatten(F.transform(per_field, lambda f: F.transform(
        f["toks"], lambda t: F.struct(f["field"].alias("field"), t["token"].alias("token"),
                                      t["start"].alias("start"), t["end"].alias("end")))))
    out = docs.select(*keys, F.inline(flat))
    return remove_stopwords(out, "token", stop_words)
