"""Exact global ranking without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Here rows are
range-partitioned and sorted on the ordering, numbered by their position inside
each partition, and shifted by the sizes of the partitions before them; only
one small row per partition ever meets in one place. The numbered rows are
checkpointed to the shared folder first so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlake.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      total_name: str | None = None) -> DataFrame:
    """Add 1-based ``name`` following ``order`` (which must be a total order).

    With ``total_name``, the row count of ``df`` is added too.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Position inside the partition: ids are consecutive per partition, in sorted order.
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_off"),
                           F.sum("_n").over(everything).alias("_gtotal"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, F.col("_off") + F.col("_pos") + 1)
    if total_name:
        out = out.withColumn(total_name, F.col("_gtotal"))
    return out.drop("_pid", "_mid", "_pos", "_off", "_gtotal")


def ntile_of(rank: Column, total: Column, buckets: int) -> Column:
    """Bucket (1..buckets) of a 1-based rank when ``total`` rows are cut into
    consecutive buckets whose sizes differ by at most one, larger buckets first."""
    q = F.floor(total / buckets)
    rem = total % buckets
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((rank - big - 1) / q) + 1).cast("int")
