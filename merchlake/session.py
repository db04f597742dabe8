"""Spark session defaults and the shared work folder.

Settings favour large inputs: adaptive execution re-plans joins and coalesces
shuffle partitions at run time, and its skew handling splits the partitions of
hot keys (the flagship online store and the best-selling product each hold a
large share of rows).
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "merchlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults.

    ``master`` is left to the cluster launcher when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query that ends inside the block."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names durable shared storage and is always read from
    the session. Only when it is unset (local runs and tests) a fresh local folder
    is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="merchlake-")
        sc.setCheckpointDir(current)
        spark.conf.set("spark.checkpoint.dir", current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run's outputs."""
    root = shared_dir(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def kept_folder(spark: SparkSession, job: str, folder: str, table: str | None = None) -> str:
    """The folder in which ``job`` keeps its state for the landed tables in ``folder``.

    Every run over the same tables gets the same folder, below ``spark.checkpoint.dir``
    itself and not below the part of it that belongs to one session. A job that adds to its
    state names the ``table`` it follows: new files beside the oldest one continue the
    state, while a table that was replaced as a whole starts a new one.
    """
    root = shared_dir(spark)
    root = (spark.conf.get("spark.checkpoint.dir", None) or root).rstrip("/")
    origin = _oldest_file(spark, f"{folder.rstrip('/')}/{table}.parquet") if table else ""
    return f"{root}/merchlake/{job}-{_short_name(folder, origin)}"


def _oldest_file(spark: SparkSession, path: str) -> str:
    """Name, time and length of the oldest data file of a table."""
    jvm = spark.sparkContext._jvm
    table = jvm.org.apache.hadoop.fs.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [(status.getModificationTime(), status.getPath().getName(), status.getLen())
             for status in fs.listStatus(table) if not status.getPath().getName().startswith(("_", "."))]
    return str(min(files, default=""))


def kept_database(job: str, folder: str) -> str:
    """Name of the database in which ``job`` keeps its tables for ``folder``."""
    return f"{job}_{_short_name(folder)}"


def _short_name(folder: str, origin: str = "") -> str:
    return hashlib.sha256(f"{folder.rstrip('/')}{origin}".encode()).hexdigest()[:12]
