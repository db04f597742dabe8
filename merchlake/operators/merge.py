"""Stored tables that are replaced by version, and upserts of re-delivered rows into them.

A table is a folder of numbered versions. A write makes a new one beside those it may
still be reading; Spark marks it complete only when all its files are in place. Readers
take complete versions alone, so a run that stops at any point leaves the last good table,
and no other step is needed to switch.

The current-version table is cut into hash buckets of its key. A batch writes only the
buckets it touches; each bucket is read from the newest version that has it. Applying a
batch twice, or batches in another order, gives the same table, because the latest
``loaded_at`` wins and equal versions are identical rows.

An old version can hold the only copy of a bucket, so files must never be removed by age.
``remove_superseded`` removes exactly what no reader of the latest table needs. Each version
lists where every bucket lies; a reader that finds one missing fails instead of returning
fewer rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.operators.versions import latest_by

BUCKET_COL = "_bucket"
#: File in a version that names the version of each bucket; Spark ignores it.
BUCKET_LIST = "_buckets"
#: Versions written by this process: the only ones whose files it may remove.
_written: set[str] = set()


def _file(spark: SparkSession, path: str) -> tuple:
    """File system and path object of ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names below ``path`` on its file system; none where it does not exist."""
    fs, folder = _file(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is not empty."""
    return bool(_children(spark, path))


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of the table at ``path``, oldest first."""
    names = sorted(name for name in _children(spark, path) if name.startswith("version-"))
    return [f"{path}/{name}" for name in names if "_SUCCESS" in _children(spark, f"{path}/{name}")]


def write_version(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Store ``df`` as the new version of the table at ``path``; return the version's folder."""
    spark = df.sparkSession
    taken = [int(name.removeprefix("version-")) for name in _children(spark, path) if name.startswith("version-")]
    target = f"{path}/version-{max(taken, default=0) + 1:09d}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    _written.add(target)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
    if partition_by == BUCKET_COL:
        listed = json.dumps(_bucket_versions(spark, path)).encode()
        fs, place = _file(spark, f"{target}/{BUCKET_LIST}")
        out = fs.create(place, True)
        out.write(bytearray(listed))
        out.close()
    return target


def _bucket_list(spark: SparkSession, version: str) -> dict[str, str] | None:
    """The list in ``version``; None if the run that wrote it stopped before the list was whole."""
    fs, place = _file(spark, f"{version}/{BUCKET_LIST}")
    if not fs.exists(place):
        return None
    source = fs.open(place)
    try:
        return json.loads(bytes(source.readAllBytes()))
    except ValueError:
        return None
    finally:
        source.close()


def _bucket_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Name of the newest complete version of each bucket.

    A version without a list adds its own buckets to the list of the version before it.
    """
    later: list[dict[str, str]] = []
    for version in reversed(complete_versions(spark, path)):
        listed = _bucket_list(spark, version)
        if listed is not None:
            later.append(listed)
            break
        later.append({name.partition("=")[2]: version.rpartition("/")[2] for name in _children(spark, version)
                      if name.startswith(f"{BUCKET_COL}=")})
    return {bucket: version for found in reversed(later) for bucket, version in found.items()}


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None before the first."""
    versions = complete_versions(spark, path)
    return spark.read.parquet(versions[-1]) if versions else None


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COL, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def read_current(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The stored bucketed table, or only some of its buckets; None where nothing is stored."""
    places = {int(bucket): version for bucket, version in _bucket_versions(spark, path).items()
              if buckets is None or int(bucket) in buckets}
    there = {version: _children(spark, f"{path}/{version}") for version in set(places.values())}
    lost = sorted(bucket for bucket, version in places.items() if f"{BUCKET_COL}={bucket}" not in there[version])
    if lost:
        raise FileNotFoundError(f"{path}: current data is missing, bucket {lost[0]} of {places[lost[0]]} and {len(lost) - 1} more")
    wanted = [f"{path}/{version}/{BUCKET_COL}={bucket}" for bucket, version in sorted(places.items())]
    return spark.read.parquet(*wanted) if wanted else None


def remove_superseded(spark: SparkSession, path: str) -> int:
    """Remove what no reader of the latest table at ``path`` needs; return the number of data files.

    Only versions that this process wrote are touched. Tables read before keep pointing to
    the files they were read from, so read them again afterwards.
    """
    versions = complete_versions(spark, path)
    current = _bucket_versions(spark, path)
    if not versions or (current and _bucket_list(spark, versions[-1]) is None):
        return 0
    needed = {f"{path}/{version}/{BUCKET_COL}={bucket}" for bucket, version in current.items()}
    removed = 0
    for version in _written.intersection(versions[:-1]):
        folders = [f"{version}/{name}" for name in _children(spark, version) if name.startswith(f"{BUCKET_COL}=")] if current else [version]
        old = [folder for folder in folders if folder not in needed]
        for folder in [version] if len(old) == len(folders) else old:
            fs, place = _file(spark, folder)
            files = fs.listFiles(place, True)
            while files.hasNext():
                removed += files.next().getPath().getName().startswith("part-")
            fs.delete(place, True)
    return removed


def replace_buckets(batch: DataFrame, path: str, key: str, buckets: int, merge) -> DataFrame | None:
    """Rewrite the buckets that ``batch`` touches with ``merge(stored and new rows)``.

    Returns the merged rows as stored, or None for an empty batch.
    """
    spark = batch.sparkSession
    numbered = with_bucket(batch, key, buckets)
    # At most ``buckets`` small integers.
    touched = sorted(row[0] for row in numbered.select(BUCKET_COL).distinct().collect())
    if not touched:
        return None
    stored = read_current(spark, path, touched)
    rows = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
    write_version(with_bucket(merge(rows), key, buckets), path, BUCKET_COL)
    return read_current(spark, path, touched)


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, key: str,
                  order_col: str = "loaded_at", buckets: int = 16,
                  keep_earliest: bool = False, identical_ties: bool = True) -> None:
    """Merge ``batch`` into the current table at ``path`` (latest ``order_col`` per ``key``,
    or the earliest with ``keep_earliest``)."""
    replace_buckets(batch, path, key, buckets, lambda rows: latest_by(
        rows, [key], order_col, earliest=keep_earliest, identical_ties=identical_ties))
