"""Streaming daily net sales with a seven-day close and a side output of late lines.

Lines arrive as a file stream. A line counts once, in its first delivered
version, and only if it was loaded before midnight of order date + 8 days; after
that its day is closed and the line goes to the late output instead. Current
orders, distinct stores and brands are lookups. Per micro-batch:

1. first versions per line in the batch, minus lines already seen in earlier
   batches (the seen store records the batch that first saw each line, so a
   replayed batch sees exactly what it saw the first time);
2. counted and late lines are written to partitions named by the batch id
   (overwritten on replay), then the seen store is updated.

The daily table is the aggregation of all counted lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.merge import path_exists, read_current, upsert_latest
from merchlake.operators.versions import latest_by
from merchlake.plans.marts import kept_status, store_brands
from merchlake.plans.staging import stage
from merchlake.session import shared_dir
from merchlake.sources.raw import conform

CLOSE_AFTER_DAYS = 8


def run_stream_daily_sales(spark: SparkSession, stream: DataFrame, cur_orders: DataFrame,
                           stores: DataFrame, brands: DataFrame, state: str,
                           buckets: int = 16) -> None:
    """Run until the available input is consumed; restartable from ``state``."""
    shared_dir(spark)
    seen_path = os.path.join(state, "seen")
    counted_path = os.path.join(state, "counted")
    late_path = os.path.join(state, "late")
    sb = broadcast_if_small(store_brands(stores.distinct(), brands.distinct()))
    lookup = (cur_orders.filter(kept_status())
              .select("order_id", "store_id", "channel", "order_date").join(sb, "store_id"))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        lines = stage("order_items", conform(batch, "order_items"))
        firsts = latest_by(lines, ["order_item_id"], earliest=True)
        seen = read_current(s, seen_path)
        if seen is not None:
            earlier = seen.filter(F.col("batch_id") < batch_id).select("order_item_id")
            firsts = firsts.join(earlier, "order_item_id", "left_anti")
        firsts = firsts.checkpoint(eager=True)
        j = firsts.join(lookup, "order_id")
        closes = F.to_timestamp(F.date_add(F.col("order_date"), CLOSE_AFTER_DAYS))
        on_time = F.col("loaded_at") < closes
        out = j.withColumn("batch_id", F.lit(batch_id)).withColumn("_on_time", on_time)
        (out.filter(F.col("_on_time")).drop("_on_time").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(counted_path))
        (out.filter(~F.col("_on_time")).drop("_on_time").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(late_path))
        marks = firsts.select("order_item_id", "loaded_at", F.lit(batch_id).alias("batch_id"))
        # A line seen again at the same load time in a later batch keeps one record.
        upsert_latest(s, marks, seen_path, "order_item_id", buckets=buckets,
                      keep_earliest=True, identical_ties=False)

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(state, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_daily_table(spark: SparkSession, state: str) -> DataFrame:
    """Daily orders, units and net sales per order date, store brand and channel."""
    counted_path = os.path.join(state, "counted")
    if not path_exists(spark, counted_path):
        return spark.createDataFrame([], "order_date date, brand_id bigint, channel string, "
                                         "order_count bigint, unit_count bigint, "
                                         "net_sales decimal(28,2)")
    return spark.read.parquet(counted_path).groupBy("order_date", "brand_id", "channel").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("unit_count"),
        F.sum("net_amount").cast("decimal(28,2)").alias("net_sales"))


def late_lines(spark: SparkSession, state: str) -> DataFrame | None:
    """Lines that arrived after their day closed."""
    late_path = os.path.join(state, "late")
    return spark.read.parquet(late_path) if path_exists(spark, late_path) else None
