"""Session settings and the shared work folder for written tables and checkpoints."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "goaltag", driver_memory: str = "16g") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``driver_memory`` matters in local mode, where every task runs in the driver's JVM; it
    takes effect only when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (builder
            .config("spark.driver.memory", driver_memory)
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a local run gets a fresh local folder once; on a cluster,
    executors would each write to their own disk, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="goaltag-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: By application: the folder of its archive, which executors fetch until the application ends.
_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, ``mapInPandas``).

    The package is zipped once per application on the driver and handed to ``addPyFile``,
    which copies it to every executor, present and future.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = _SHIPPED[sc.applicationId] = tempfile.TemporaryDirectory(prefix="goaltag-")
    sc.addPyFile(shutil.make_archive(os.path.join(folder.name, "goaltag"), "zip",
                                     os.path.dirname(root), os.path.basename(root)))
