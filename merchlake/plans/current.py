"""Current versions and version histories of re-delivered rows.

Order headers, order lines and customers are delivered again when they change.
The current table keeps, per key, the row with the latest ``loaded_at``; the
result does not depend on how rows were split into deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlake.operators.versions import latest_by
from merchlake.plans.staging import with_staged


def current_order_headers(staged_orders: DataFrame) -> DataFrame:
    """Latest version of each order (staged order headers in, one row per order_id)."""
    return latest_by(staged_orders, ["order_id"])


def current_order_items(staged_items: DataFrame) -> DataFrame:
    """Latest version of each order line, one row per order_item_id."""
    return latest_by(staged_items, ["order_item_id"])


def current_customers(staged_customers: DataFrame) -> DataFrame:
    """Latest delivered row of each customer, one row per customer_id."""
    return latest_by(staged_customers, ["customer_id"])


def customer_tier_history(customers: DataFrame) -> DataFrame:
    """Loyalty-tier validity intervals per customer.

    Per customer, distinct deliveries ordered by ``loaded_at``; a delivery opens
    a new interval when its tier differs from the previous delivery's (NULL equals
    NULL). Because unchanged deliveries merge into the interval before them, the
    change points of the delivery sequence are exactly the kept rows.
    """
    rows = customers.select("customer_id", "loyalty_tier", "loaded_at").distinct()
    w = Window.partitionBy("customer_id").orderBy("loaded_at")
    marked = rows.withColumn("_prev", F.lag("loyalty_tier").over(w)) \
                 .withColumn("_first", F.row_number().over(w) == 1)
    kept = marked.filter(F.col("_first") | ~F.col("loyalty_tier").eqNullSafe(F.col("_prev")))
    w2 = Window.partitionBy("customer_id").orderBy("valid_from")
    return (kept.select("customer_id", "loyalty_tier", F.col("loaded_at").alias("valid_from"))
            .withColumn("valid_to", F.lead("valid_from").over(w2))
            .withColumn("is_current", F.col("valid_to").isNull()))


def order_status_changes(order_headers: DataFrame) -> DataFrame:
    """Orders delivered in two or more versions, with first and current status."""
    versions = order_headers.select("order_id", "order_status", "loaded_at").distinct()
    agg = versions.groupBy("order_id").agg(
        F.min_by("order_status", "loaded_at").alias("first_status"),
        F.max_by("order_status", "loaded_at").alias("current_status"),
        F.count_distinct("loaded_at").alias("version_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (agg.filter(F.col("version_count") >= 2)
            .withColumn("status_changed",
                        ~F.col("first_status").eqNullSafe(F.col("current_status")))
            .select("order_id", "first_status", "current_status", "version_count",
                    "first_loaded_at", "last_loaded_at", "status_changed"))


# --- The same results written for DuckDB over the landed tables (independent check) ---


CURRENT_ORDER_HEADERS_SQL = with_staged("SELECT * FROM cur_orders")
CURRENT_ORDER_ITEMS_SQL = with_staged("SELECT * FROM cur_items")
CURRENT_CUSTOMERS_SQL = with_staged("SELECT * FROM cur_customers")

CUSTOMER_TIER_HISTORY_SQL = with_staged("""
SELECT customer_id, loyalty_tier, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM (
  SELECT customer_id, loyalty_tier, loaded_at AS valid_from FROM (
    SELECT customer_id, loyalty_tier, loaded_at,
      lag(loyalty_tier) OVER w AS prev_tier, row_number() OVER w AS rn
    FROM (SELECT DISTINCT customer_id, loyalty_tier, loaded_at FROM stg_customers)
    WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)) x
  WHERE rn = 1 OR prev_tier IS DISTINCT FROM loyalty_tier) k
""")

ORDER_STATUS_CHANGES_SQL = with_staged("""
SELECT order_id,
  max(CASE WHEN rn_first = 1 THEN order_status END) AS first_status,
  max(CASE WHEN rn_last = 1 THEN order_status END) AS current_status,
  CAST(count(*) AS BIGINT) AS version_count,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  max(CASE WHEN rn_first = 1 THEN order_status END)
    IS DISTINCT FROM max(CASE WHEN rn_last = 1 THEN order_status END) AS status_changed
FROM (
  SELECT order_id, order_status, loaded_at,
    row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn_first,
    row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn_last
  FROM (SELECT DISTINCT order_id, order_status, loaded_at FROM stg_orders)) v
GROUP BY order_id HAVING count(*) >= 2
""")
