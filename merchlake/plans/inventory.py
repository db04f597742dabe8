"""Inventory reports: latest positions, stock-outs, snapshot deltas, foreign-brand stock,
quarterly sell-through, unsold products and stores without sales.

Every snapshot is kept in the staged inventory; "latest" choices are made per
(store, product) with a single aggregation (``max_by`` over the ordering key),
and consecutive-snapshot windows are partitioned by (store, product), whose
size is bounded by the number of snapshot dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlake.functions.arith import exact_ratio
from merchlake.operators.joins import broadcast_if_small
from merchlake.plans.marts import kept_status
from merchlake.plans.staging import duck_ratio, with_staged

_POSITION_COLS = ["store_id", "product_id", "snapshot_date", "inventory_id", "quantity_on_hand",
                  "quantity_reserved", "quantity_available"]


def latest_inventory_position(inventory: DataFrame) -> DataFrame:
    """Latest snapshot row per (store, product); ties on date go to the greatest inventory_id."""
    rows = inventory.filter(F.col("snapshot_date").isNotNull())
    picked = rows.groupBy("store_id", "product_id").agg(F.max_by(
        F.struct("snapshot_date", "inventory_id", "quantity_on_hand", "quantity_reserved",
                 "quantity_available"),
        F.struct("snapshot_date", "inventory_id")).alias("_r"))
    return picked.select("store_id", "product_id", "_r.*").select(*_POSITION_COLS)


def stockout_report(positions: DataFrame) -> DataFrame:
    """Share of a store's stocked products that are unavailable at their latest snapshot."""
    out_flag = F.coalesce(F.col("quantity_available") <= 0, F.lit(True))
    agg = positions.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products_stocked"),
        F.count_if(out_flag).alias("products_out"))
    return agg.withColumn("stockout_rate",
                          exact_ratio("products_out", "products_stocked", 4, "decimal(10,4)",
                                      num_type="decimal(20,0)", den_type="decimal(20,0)"))


def inventory_snapshot_deltas(inventory: DataFrame) -> DataFrame:
    """On-hand change between consecutive snapshots of each store and product."""
    rows = inventory.filter(F.col("snapshot_date").isNotNull())
    per_date = rows.groupBy("store_id", "product_id", "snapshot_date").agg(
        F.max_by("quantity_on_hand", "inventory_id").alias("quantity_on_hand"))
    w = Window.partitionBy("store_id", "product_id").orderBy("snapshot_date")
    return (per_date
            .withColumn("previous_snapshot_date", F.lag("snapshot_date").over(w))
            .withColumn("previous_on_hand", F.lag("quantity_on_hand").over(w))
            .withColumn("on_hand_change", F.col("quantity_on_hand") - F.col("previous_on_hand"))
            .select("store_id", "product_id", "snapshot_date", "quantity_on_hand",
                    "previous_snapshot_date", "previous_on_hand", "on_hand_change"))


def inventory_foreign_brand_stock(inventory: DataFrame, stores: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Inventory rows and units where a store holds another brand's product."""
    st = broadcast_if_small(stores.distinct().select("store_id",
                                                     F.col("brand_id").alias("store_brand_id")))
    pr = broadcast_if_small(products.select("product_id",
                                            F.col("brand_id").alias("product_brand_id")))
    j = inventory.join(st, "store_id").join(pr, "product_id")
    j = j.filter(F.col("store_brand_id").isNotNull() & F.col("product_brand_id").isNotNull()
                 & (F.col("store_brand_id") != F.col("product_brand_id")))
    return j.groupBy("store_brand_id", "product_brand_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("quantity_on_hand").cast("bigint").alias("units_on_hand"))


def _quarter(c) -> F.Column:
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def sell_through_by_quarter(kept_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold in a quarter against units sold plus stock on hand at quarter end."""
    sold = (kept_lines.filter(F.col("order_date").isNotNull())
            .groupBy("product_id", _quarter(F.col("order_date")).alias("quarter"))
            .agg(F.sum("quantity").alias("units_sold")))
    ends = inventory.filter(F.col("snapshot_date") == F.last_day(F.col("snapshot_date")))
    ends = ends.filter(F.month("snapshot_date") % 3 == 0)
    per_pair = ends.groupBy("store_id", "product_id", "snapshot_date").agg(
        F.max_by("quantity_on_hand", "inventory_id").alias("_oh"))
    stock = per_pair.groupBy("product_id", _quarter(F.col("snapshot_date")).alias("quarter")) \
        .agg(F.sum("_oh").alias("ending_on_hand"))
    zero = F.lit(0).cast("bigint")
    both = (sold.select("product_id", "quarter", "units_sold", zero.alias("ending_on_hand"))
            .unionByName(stock.select("product_id", "quarter", zero.alias("units_sold"),
                                      "ending_on_hand")))
    agg = both.groupBy("product_id", "quarter").agg(
        F.coalesce(F.sum("units_sold"), zero).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("ending_on_hand"), zero).cast("bigint").alias("ending_on_hand"))
    den = F.col("units_sold") + F.col("ending_on_hand")
    return agg.withColumn("sell_through", F.when(
        den > 0, exact_ratio(F.col("units_sold"), den, 4, "decimal(20,4)",
                             num_type="decimal(20,0)", den_type="decimal(20,0)")))


def unsold_products(products: DataFrame, kept_lines: DataFrame,
                    inventory: DataFrame) -> DataFrame:
    """Catalogue products that no kept line sold, with whether any store holds stock."""
    sold = kept_lines.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    stocked = (inventory.filter(F.col("quantity_on_hand") > 0).select("product_id").distinct()
               .withColumn("has_stock", F.lit(True)))
    p = products.select("product_id", "brand_id", "category").join(sold, "product_id",
                                                                   "left_anti")
    return (p.join(stocked, "product_id", "left")
            .select("product_id", "brand_id", "category",
                    F.coalesce("has_stock", F.lit(False)).alias("has_stock")))


def stores_without_sales(stores: DataFrame, cur_orders: DataFrame,
                         cur_items: DataFrame) -> DataFrame:
    """Stores with no kept order that has a line, with their order counts of any status."""
    with_lines = cur_items.select("order_id").distinct()
    selling = (cur_orders.filter(kept_status()).join(with_lines, "order_id", "left_semi")
               .select("store_id").distinct())
    counts = cur_orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders_total"),
        F.count_if(F.col("order_status") == "cancelled").alias("cancelled_orders"))
    st = stores.distinct().select("store_id", "store_name", "brand_id", "store_type")
    out = st.join(selling, "store_id", "left_anti").join(counts, "store_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("store_id", "store_name", "brand_id", "store_type",
                      F.coalesce("orders_total", zero).alias("orders_total"),
                      F.coalesce("cancelled_orders", zero).alias("cancelled_orders"))


# --- The reports written for DuckDB over the landed tables (independent check) ---

LATEST_INVENTORY_POSITION_BODY = """
SELECT store_id, product_id, snapshot_date, inventory_id, quantity_on_hand, quantity_reserved,
  quantity_available FROM stg_inventory WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                           ORDER BY snapshot_date DESC, inventory_id DESC) = 1
"""
LATEST_INVENTORY_POSITION_SQL = with_staged(LATEST_INVENTORY_POSITION_BODY)

STOCKOUT_REPORT_SQL = with_staged(f"""
SELECT store_id, products_stocked, products_out,
  {duck_ratio('products_out', 'products_stocked', 4, 0, 0, 'DECIMAL(10,4)')} AS stockout_rate
FROM (SELECT store_id, CAST(count(*) AS BIGINT) AS products_stocked,
        CAST(count(*) FILTER (WHERE coalesce(quantity_available <= 0, true)) AS BIGINT)
          AS products_out
      FROM lp GROUP BY store_id) t
""", ctes=f"lp AS ({LATEST_INVENTORY_POSITION_BODY})")

INVENTORY_SNAPSHOT_DELTAS_SQL = with_staged("""
SELECT store_id, product_id, snapshot_date, quantity_on_hand,
  lag(snapshot_date) OVER w AS previous_snapshot_date,
  lag(quantity_on_hand) OVER w AS previous_on_hand,
  quantity_on_hand - lag(quantity_on_hand) OVER w AS on_hand_change
FROM (SELECT * FROM stg_inventory WHERE snapshot_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                 ORDER BY inventory_id DESC) = 1) d
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)
""")

INVENTORY_FOREIGN_BRAND_STOCK_SQL = with_staged("""
SELECT s.brand_id AS store_brand_id, p.brand_id AS product_brand_id, v.snapshot_date,
  CAST(count(*) AS BIGINT) AS row_count, CAST(sum(v.quantity_on_hand) AS BIGINT) AS units_on_hand
FROM stg_inventory v JOIN dist_stores s ON s.store_id = v.store_id
JOIN stg_products p ON p.product_id = v.product_id
WHERE s.brand_id IS NOT NULL AND p.brand_id IS NOT NULL AND s.brand_id <> p.brand_id
GROUP BY s.brand_id, p.brand_id, v.snapshot_date
""")

SELL_THROUGH_BY_QUARTER_SQL = with_staged(f"""
SELECT product_id, quarter, units_sold, ending_on_hand,
  CASE WHEN units_sold + ending_on_hand > 0 THEN
    {duck_ratio('units_sold', 'units_sold + ending_on_hand', 4, 0, 0, 'DECIMAL(20,4)')} END
    AS sell_through
FROM (
  SELECT product_id, quarter, CAST(coalesce(sum(us), 0) AS BIGINT) AS units_sold,
    CAST(coalesce(sum(oh), 0) AS BIGINT) AS ending_on_hand
  FROM (
    SELECT product_id, CAST(year(order_date) AS VARCHAR) || '-Q' || CAST(quarter(order_date) AS VARCHAR)
      AS quarter, quantity AS us, 0 AS oh FROM kept_lines WHERE order_date IS NOT NULL
    UNION ALL
    SELECT product_id, CAST(year(snapshot_date) AS VARCHAR) || '-Q'
      || CAST(quarter(snapshot_date) AS VARCHAR), 0, quantity_on_hand
    FROM (SELECT * FROM stg_inventory
          WHERE snapshot_date = last_day(snapshot_date) AND month(snapshot_date) % 3 = 0
          QUALIFY row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                     ORDER BY inventory_id DESC) = 1) e) u
  GROUP BY product_id, quarter) t
""")

UNSOLD_PRODUCTS_SQL = with_staged("""
SELECT p.product_id, p.brand_id, p.category,
  EXISTS (SELECT 1 FROM stg_inventory v WHERE v.product_id = p.product_id
          AND v.quantity_on_hand > 0) AS has_stock
FROM stg_products p
WHERE NOT EXISTS (SELECT 1 FROM kept_lines k WHERE k.product_id = p.product_id)
""")

STORES_WITHOUT_SALES_SQL = with_staged("""
SELECT s.store_id, s.store_name, s.brand_id, s.store_type,
  CAST((SELECT count(*) FROM cur_orders o WHERE o.store_id = s.store_id) AS BIGINT)
    AS orders_total,
  CAST((SELECT count(*) FROM cur_orders o WHERE o.store_id = s.store_id
        AND o.order_status = 'cancelled') AS BIGINT) AS cancelled_orders
FROM dist_stores s
WHERE NOT EXISTS (SELECT 1 FROM kept_lines k WHERE k.store_id = s.store_id)
""")


def inventory_weeks_of_cover(positions: DataFrame, forecast: DataFrame,
                             low_weeks: float = 2.0, high_weeks: float = 26.0) -> DataFrame:
    """Weeks of stock cover per store and product at the forecast sales rate.

    ``positions`` are latest inventory positions; ``forecast`` holds weekly
    forecast units per (product, store). The rate is the mean forecast over the
    horizon; cover is available units divided by it. Status: 'stockout' when
    nothing is available, 'at_risk' below ``low_weeks``, 'overstock' above
    ``high_weeks`` or with stock but no expected demand, else 'healthy'.
    """
    rate = forecast.groupBy("store_id", "product_id").agg(
        F.avg("forecast_units").alias("weekly_rate"))
    j = positions.join(rate, ["store_id", "product_id"], "left").withColumn(
        "weekly_rate", F.coalesce(F.col("weekly_rate"), F.lit(0.0)))
    avail = F.col("quantity_available")
    cover = F.when((F.col("weekly_rate") > 0) & avail.isNotNull(),
                   F.round(avail.cast("double") / F.col("weekly_rate"), 2))
    status = (F.when(avail.isNull() | (avail <= 0), "stockout")
              .when(F.col("weekly_rate") <= 0, "overstock")
              .when(cover < low_weeks, "at_risk")
              .when(cover > high_weeks, "overstock")
              .otherwise("healthy"))
    return j.select("store_id", "product_id", "snapshot_date", "quantity_available",
                    "weekly_rate", cover.alias("weeks_of_cover"), status.alias("cover_status"))
