"""Partitions whose number follows the rows of a table.

Spark merges small shuffle partitions by their compressed size. Ids, dates and money compress
so well that millions of rows end up in one task, whose sorts and hash tables then need
gigabytes. Tables that grow with the business are therefore cut by their number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one partition: at most a few hundred MB in the sorts and hash tables of a task.
TASK_ROWS = 500_000


def spread(df: DataFrame, *keys: str, rows: int = TASK_ROWS, like: DataFrame | None = None) -> DataFrame:
    """``df`` partitioned by ``keys``, with about ``rows`` rows or fewer in each partition.

    Groups and joins by ``keys`` reuse these partitions; with at least the session's number of
    them, it is the other side of a join that moves. A table that gives every core no more than
    one such partition stays as it is. Rows are counted in ``like``, the table as it was read,
    where ``df`` is costly to compute.
    """
    spark = df.sparkSession
    parts = (df if like is None else like).count() // rows + 1
    if parts <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
