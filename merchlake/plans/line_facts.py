"""Line-level sales facts: one row per current order line with all that is known about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlake.operators.joins import broadcast_if_small
from merchlake.plans.marts import MONEY_SUM, kept_status


def tiers_when_ordering(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order, the buyer's loyalty tier as last delivered up to the day of the order."""
    known = customers.select("customer_id", "loyalty_tier", F.col("loaded_at").alias("_known")).distinct()
    return (orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
            .join(known, "customer_id").filter(F.to_date("_known") <= F.col("order_date"))
            .groupBy("order_id").agg(F.max_by("loyalty_tier", "_known").alias("tier_at_order")))


def sales_line_facts(cur_items: DataFrame, cur_orders: DataFrame, stores: DataFrame, products: DataFrame,
                     customers: DataFrame, returns: DataFrame) -> DataFrame:
    """Every current line with its order, store, product, the buyer's tier then, and returns.

    Lookups that fail leave NULLs; no line is dropped or repeated. Orders get their store and
    tier before they meet the lines, and returns are summed per line first.
    """
    store_brand = broadcast_if_small(stores.select("store_id", F.col("brand_id").alias("store_brand_id")).distinct())
    orders = (cur_orders.select("order_id", "customer_id", "store_id", "channel", "order_date", "order_status")
              .join(tiers_when_ordering(cur_orders, customers), "order_id", "left")
              .join(store_brand, "store_id", "left"))
    catalogue = broadcast_if_small(products.select("product_id", F.col("brand_id").alias("product_brand_id"), "category"))
    returned = returns.groupBy("order_item_id").agg(
        F.sum("quantity_returned").alias("_units"), F.sum("return_amount").alias("_refund"))
    joined = (cur_items.join(orders, "order_id", "left").join(returned, "order_item_id", "left")
              .join(catalogue, "product_id", "left"))
    refund = F.coalesce("_refund", F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "order_item_id", "order_id", "customer_id", "store_id", "store_brand_id", "channel", "order_date",
        "order_status", F.coalesce(kept_status(), F.lit(False)).alias("is_sale"), "tier_at_order", "product_id",
        "product_brand_id", "category", "quantity", "gross_amount", "discount_amount", "net_amount",
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_returned"), refund.alias("refund_total"),
        (F.col("net_amount") - refund).cast(MONEY_SUM).alias("net_after_refunds"))
