"""Sketch-based reports: approximate distinct buyers, order-value quantiles, heavy-hitter
products and a reproducible stratified sample.

Sketches are merged from per-partition partial states, so a hot store or a hot
product never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.scalars import with_scalars
from merchlake.plans.marts import kept_status
from merchlake.plans.staging import with_staged


def approx_distinct_customers_daily(cur_orders: DataFrame, stores: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per order date and store brand."""
    o = cur_orders.filter(kept_status() & F.col("order_date").isNotNull()
                          & F.col("customer_id").isNotNull())
    st = broadcast_if_small(stores.distinct().select("store_id", "brand_id"))
    j = o.select("order_date", "store_id", "customer_id").join(st, "store_id")
    return j.groupBy("order_date", "brand_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def approx_order_value_quantiles(cur_orders: DataFrame, cur_items: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of kept order net value per store."""
    values = (cur_items.groupBy("order_id").agg(F.sum("net_amount").alias("_v"))
              .filter(F.col("_v").isNotNull()))
    o = (cur_orders.filter(kept_status() & F.col("store_id").isNotNull())
         .select("order_id", "store_id").join(values, "order_id"))
    q = F.percentile_approx(F.col("_v").cast("double"), [0.5, 0.9], accuracy)
    agg = o.groupBy("store_id").agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
    return agg.select("store_id", "order_count", F.col("_q")[0].alias("p50_value"),
                      F.col("_q")[1].alias("p90_value"))


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products held by at least ``min_share`` of kept lines, with their line counts.

    Counts are exact (a partial aggregation per product), which is within any
    approximation bound and cheaper than a sketch for one key per row.
    """
    kept = lines.filter(F.col("product_id").isNotNull())
    counts = kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = kept.agg(F.count(F.lit(1)).alias("_total"))
    j = with_scalars(counts, total)
    return (j.filter(F.col("_n") >= F.lit(min_share) * F.col("_total"))
            .select("product_id", F.col("_n").cast("double").alias("estimated_lines"),
                    (F.col("_n") / F.col("_total")).alias("estimated_share")))


def stratified_order_sample(cur_orders: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Kept orders, each kept independently with probability ``fraction``.

    The draw is a hash of (order_id, seed), so it is reproducible whatever the
    partitioning and independent across orders within each store stratum.
    """
    o = cur_orders.filter(kept_status())
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(scale))
    return o.filter(u < F.lit(int(fraction * scale)))


# --- Heavy hitters written for DuckDB over the landed tables (exact counts) ---


HEAVY_HITTER_PRODUCTS_SQL = with_staged("""
SELECT product_id, CAST(n AS DOUBLE) AS estimated_lines, n / t::DOUBLE AS estimated_share
FROM (SELECT product_id, count(*) AS n, (SELECT count(*) FROM kept_lines
                                         WHERE product_id IS NOT NULL) AS t
      FROM kept_lines WHERE product_id IS NOT NULL GROUP BY product_id) x
WHERE n >= 0.01 * t
""")
