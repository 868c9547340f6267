"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.session import run_dir

#: Size of the bitmap that finds rows by id: one megabyte.
ID_BITS = 1 << 23


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running, and later
    readers do not repeat the work behind the table. The folder stays for as long as results
    that read it may be in use; whoever owns the checkpoint folder clears it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids``, and a few others, for a join to decide on.

    A bitmap of hashed ids, of fixed size and so fit for a broadcast, rules out most other rows where
    they are read. If there are too many ids for it, it rules out less.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    word, bit = F.shiftright(slot, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    bitmap = ids.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    likely = docs.withColumn("word", word).join(F.broadcast(bitmap), "word").filter(F.col("bits").bitwiseAND(bit) != 0)
    return likely.select(docs.columns)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
