"""Transfers of surplus stock between the stores of a brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.scalars import with_scalars
from merchlake.plans.marts import kept_status

SALES_DAYS = 91


def stock_targets(cur_items: DataFrame, cur_orders: DataFrame, days: int = SALES_DAYS) -> DataFrame:
    """Units each store sold of each product in the last ``days`` days with orders."""
    orders = cur_orders.filter(kept_status()).select("order_id", "store_id", "order_date")
    recent = with_scalars(orders, orders.agg(F.max("order_date").alias("_last"))).filter(
        F.datediff("_last", "order_date") < days)
    return (cur_items.select("order_id", "product_id", "quantity").join(recent, "order_id")
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_sold")))


def stock_transfer_plan(positions: DataFrame, stores: DataFrame, targets: DataFrame) -> DataFrame:
    """Moves that level surplus and shortage of each product within each brand.

    Surpluses are laid end to end by store, and so are shortages. Every stretch between two
    ends then has one sender and one receiver, so no pairs of stores are tried. A window holds
    one product's stores of one brand.
    """
    brands = stores.select("store_id", "brand_id").filter(F.col("brand_id").isNotNull()).distinct()
    spare = (positions.filter(F.col("quantity_available").isNotNull())
             .select("store_id", "product_id", "quantity_available")
             .join(broadcast_if_small(brands), "store_id").join(targets, ["store_id", "product_id"], "left")
             .withColumn("_spare", F.col("quantity_available") - F.greatest(F.coalesce("_sold", F.lit(0)), F.lit(0)))
             .filter("_spare <> 0").withColumn("_sends", F.col("_spare") > 0))
    group = Window.partitionBy("product_id", "brand_id")
    laid = spare.withColumn("_end", F.sum(F.abs("_spare")).over(
        Window.partitionBy("product_id", "brand_id", "_sends").orderBy("store_id")))
    onwards = group.orderBy("_end", "_sends").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    moves = laid.select(
        "product_id", "brand_id",
        F.first(F.when(F.col("_sends"), F.col("store_id")), ignorenulls=True).over(onwards).alias("from_store_id"),
        F.first(F.when(~F.col("_sends"), F.col("store_id")), ignorenulls=True).over(onwards).alias("to_store_id"),
        (F.col("_end") - F.lag("_end", 1, 0).over(group.orderBy("_end", "_sends"))).alias("units"))
    return moves.filter("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
