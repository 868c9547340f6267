"""Tag a patent corpus as a stream: files are picked up as they land in a folder.

Matching groups by document, so it cannot run as one stateful streaming operator; each
micro-batch is tagged as an ordinary DataFrame inside ``foreachBatch``. Exactly-once output
comes from the batch id, which Structured Streaming replays unchanged after a failure:

* tagged rows go to ``<out>/batch=<id>``, written with overwrite, so a replayed batch
  replaces its own files and never adds a second copy;
* counts go to such folders, too, one per batch; the totals are their sum when they are read.

The rules are compiled once, before the stream starts, and reused by every batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.sources.corpus import PATENT_SCHEMA, with_row_key

BATCH_COLUMN = "batch"


def corpus_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the patent files under ``path`` with the declared schema and a row key.

    A file stream watches a folder; when ``path`` is a single file, its folder is watched
    with a name filter that admits only that file.
    """
    reader = (spark.readStream.schema(PATENT_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return with_row_key(reader.option("pathGlobFilter", name).parquet(folder))
    return with_row_key(reader.parquet(path))


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str, name: str | None = None) -> None:
    """Run ``handle(batch_df, batch_id)`` over every file present now, then stop.

    Progress (offsets and commits) lives in ``checkpoint``; running the same call again
    resumes after the last committed batch.
    """
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a plain file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one batch's rows to ``<out>/batch=<id>``, replacing an earlier attempt."""
    (df.write.mode("overwrite").option("compression", "zstd")
     .parquet(f"{out}/{BATCH_COLUMN}={batch_id}"))


def batch_totals(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The sums over all batches of the last column in ``schema``, by the others."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(out)
    *keys, count = [column.split()[0] for column in schema.split(", ")]
    return rows.groupBy(*keys).agg(F.sum(count).alias(count))
