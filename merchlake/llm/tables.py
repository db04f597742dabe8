"""Reading corpus tables and storing the results of a step between two shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from merchlake.session import fresh_folder, released_shuffles


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Steps:
    """Tables that one run writes below the shared checkpoint folder.

    A stored step survives lost executors and frees the shuffle files behind it.
    ``drop`` removes a table that no later step reads; only tables that this object
    has written can be removed.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_folder(spark, label)
        self.paths: dict[str, str] = {}

    def store(self, name: str, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Write ``df`` and return the stored table.

        ``rows_per_file`` limits the rows of a file (0: no limit). Spark reads thousands of rows
        of a file at once, which is too much memory where each row holds megabytes.
        """
        path = self.paths[name] = f"{self.root}/{name}"
        with released_shuffles(self.spark):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables stored earlier by this object."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(conf).delete(path, True)


def text_chunks(batches: Iterator[pa.RecordBatch],
                characters: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the second column of a piece holds about ``characters``.

    Python needs many times the memory of a text for its words; small pieces keep a
    task's memory the same however many rows Spark puts into one batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > characters:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(size)
        if start < len(sizes):
            yield batch.slice(start)
