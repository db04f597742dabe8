"""The four fact tables and their reconciliation.

Inputs are staged DataFrames (every delivered row, versions and repeats
included), so join multiplicities follow the raw data: an order row delivered
twice doubles the lines it matches. Brand comes from the store in the sales,
store and inventory facts and from the product in the return-rate fact. Only
orders whose status is exactly 'cancelled' or NULL are excluded from sales.

Plan shape: order lines are summed per order before they meet the order
headers, so the large line table is shuffled once, already combined, and the
join reuses that partitioning; stores and brands are joined to the (smaller)
order side through a size-checked broadcast. The per-product sales of the
return-rate fact are aggregated before joining products, which keeps the hot
best-selling product from ever forming one huge join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlake.functions.arith import exact_ratio
from merchlake.plans.staging import duck_ratio, with_staged
from merchlake.operators.joins import broadcast_if_small

MONEY_SUM = "decimal(28,2)"


def kept_status(col: str = "order_status"):
    """Sales keep every order whose status is known and not exactly 'cancelled'."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit("cancelled"))


def store_brands(stores: DataFrame, brands: DataFrame, store_cols=("store_id", "brand_id")) -> DataFrame:
    """Stores joined to their owning brand (inner: unknown brands drop, repeats multiply)."""
    return stores.select(*store_cols).join(brands.select("brand_id", "brand_name"), "brand_id")


def _order_totals(order_items: DataFrame) -> DataFrame:
    """Per order_id: sums of quantity, gross, discount and net over its lines."""
    return (order_items.filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(
                F.sum("quantity").alias("unit_count"),
                F.sum("gross_amount").alias("gross_sales"),
                F.sum("discount_amount").alias("total_discount"),
                F.sum("net_amount").alias("net_sales")))


def _kept_orders_with_brand(orders: DataFrame, stores: DataFrame, brands: DataFrame,
                            order_cols, store_cols) -> DataFrame:
    sb = broadcast_if_small(store_brands(stores, brands, store_cols))
    return (orders.filter(kept_status()).select("order_id", "store_id", *order_cols)
            .join(sb, "store_id"))


def daily_sales(order_items: DataFrame, orders: DataFrame, stores: DataFrame,
                brands: DataFrame) -> DataFrame:
    """Orders, units, gross, discount and net per order date, store brand and channel."""
    o = _kept_orders_with_brand(orders, stores, brands, ["order_date", "channel"],
                                ("store_id", "brand_id"))
    j = o.join(_order_totals(order_items), "order_id")
    agg = j.groupBy("order_date", "brand_id", "brand_name", "channel").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("unit_count").alias("unit_count"),
        F.sum("gross_sales").cast(MONEY_SUM).alias("gross_sales"),
        F.sum("total_discount").cast(MONEY_SUM).alias("total_discount"),
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"))
    key = F.concat(F.col("order_date").cast("string"), F.lit("|"),
                   F.col("brand_id").cast("string"), F.lit("|"), F.col("channel"))
    return agg.withColumn("daily_sales_key", key)


def store_performance(order_items: DataFrame, orders: DataFrame, stores: DataFrame,
                      brands: DataFrame) -> DataFrame:
    """Orders, units, gross and net sales and average order value per store."""
    o = _kept_orders_with_brand(orders, stores, brands, [],
                                ("store_id", "store_name", "store_type", "brand_id"))
    j = o.join(_order_totals(order_items), "order_id")
    agg = j.groupBy("store_id", "store_name", "store_type", "brand_id", "brand_name").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("unit_count").alias("unit_count"),
        F.sum("gross_sales").cast(MONEY_SUM).alias("gross_sales"),
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"))
    return agg.withColumn("avg_order_value",
                          exact_ratio("net_sales", "order_count", 2, MONEY_SUM,
                                      den_type="decimal(20,0)"))


def inventory_availability(inventory: DataFrame, stores: DataFrame, products: DataFrame,
                           brands: DataFrame) -> DataFrame:
    """Every inventory row with store, brand and product attributes and availability."""
    sb = broadcast_if_small(store_brands(stores, brands,
                                         ("store_id", "store_name", "store_type", "brand_id")))
    prod = broadcast_if_small(products.select("product_id", "sku", "product_name", "category"))
    j = inventory.join(sb, "store_id").join(prod, "product_id")
    return j.select(
        "inventory_id", "snapshot_date", "store_id", "store_name", "store_type", "brand_id",
        "brand_name", "product_id", "sku", "product_name", "category", "quantity_on_hand",
        "quantity_reserved", "quantity_available",
        F.coalesce(F.col("quantity_available") > 0, F.lit(False)).alias("is_available"))


def kept_order_multiplicity(orders: DataFrame) -> DataFrame:
    """Per order_id, how many kept order rows it has (the join multiplicity of its lines)."""
    return (orders.filter(kept_status()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("_mult")))


def product_return_rates(order_items: DataFrame, orders: DataFrame, returns: DataFrame,
                         products: DataFrame, brands: DataFrame) -> DataFrame:
    """Units sold and returned, net sales, refunds and return rate per product."""
    lines = order_items.select("order_id", "product_id", "quantity", "net_amount")
    sold = (lines.join(kept_order_multiplicity(orders), "order_id")
            .groupBy("product_id").agg(
                F.sum(F.col("quantity") * F.col("_mult")).alias("units_sold"),
                F.sum(F.col("net_amount") * F.col("_mult")).cast(MONEY_SUM).alias("net_sales")))
    returned = returns.groupBy("product_id").agg(
        F.sum("quantity_returned").alias("units_returned"),
        F.sum("return_amount").cast(MONEY_SUM).alias("return_amount"))
    b = broadcast_if_small(brands.select("brand_id", "brand_name"))
    prod = (products.select("product_id", "sku", "product_name", "category", "brand_id")
            .join(b, "brand_id"))
    j = prod.join(sold, "product_id", "left").join(returned, "product_id", "left")
    zero_money = F.lit(0).cast(MONEY_SUM)
    out = j.select(
        "product_id", "sku", "product_name", "category", "brand_id", "brand_name",
        F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
        F.coalesce("units_returned", F.lit(0).cast("bigint")).alias("units_returned"),
        F.coalesce("net_sales", zero_money).alias("net_sales"),
        F.coalesce("return_amount", zero_money).alias("return_amount"))
    return out.withColumn("return_rate",
                          exact_ratio("units_returned", "units_sold", 4, "decimal(28,4)",
                                      num_type="decimal(20,0)", den_type="decimal(20,0)"))


def sales_reconciliation(daily: DataFrame, stores_perf: DataFrame,
                         return_rates: DataFrame) -> DataFrame:
    """Totals of units and net sales per mart and their difference to daily sales."""
    def totals(df, name, units_col):
        return df.agg(F.lit(name).alias("mart_name"),
                      F.coalesce(F.sum(units_col), F.lit(0)).cast("bigint").alias("total_units"),
                      F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,2)")
                      .alias("total_net_sales"))
    parts = (totals(daily, "daily_sales", "unit_count")
             .unionByName(totals(stores_perf, "store_performance", "unit_count"))
             .unionByName(totals(return_rates, "product_return_rates", "units_sold")))
    # Three one-row totals: a window over them is cheaper and clearer than a join.
    everything = Window.partitionBy(F.lit(1))
    is_base = F.col("mart_name") == F.lit("daily_sales")
    base_units = F.max(F.when(is_base, F.col("total_units"))).over(everything)
    base_net = F.max(F.when(is_base, F.col("total_net_sales"))).over(everything)
    return parts.select("mart_name", "total_units", "total_net_sales",
                        (F.col("total_units") - base_units).alias("units_diff"),
                        (F.col("total_net_sales") - base_net).cast("decimal(38,2)")
                        .alias("net_sales_diff"))


# --- The facts written for DuckDB over the landed tables (independent check) ---


_KEPT_SQL = "o.order_status IS NOT NULL AND o.order_status <> 'cancelled'"

DAILY_SALES_BODY = f"""
SELECT o.order_date, b.brand_id, b.brand_name, o.channel,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
  CAST(sum(i.quantity) AS BIGINT) AS unit_count,
  CAST(sum(i.gross_amount) AS DECIMAL(28,2)) AS gross_sales,
  CAST(sum(i.discount_amount) AS DECIMAL(28,2)) AS total_discount,
  CAST(sum(i.net_amount) AS DECIMAL(28,2)) AS net_sales,
  CAST(o.order_date AS VARCHAR) || '|' || CAST(b.brand_id AS VARCHAR) || '|' || o.channel
    AS daily_sales_key
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
JOIN stg_stores s ON o.store_id = s.store_id JOIN stg_brands b ON s.brand_id = b.brand_id
WHERE {_KEPT_SQL}
GROUP BY o.order_date, b.brand_id, b.brand_name, o.channel
"""
DAILY_SALES_SQL = with_staged(DAILY_SALES_BODY)

STORE_PERFORMANCE_BODY = f"""
SELECT store_id, store_name, store_type, brand_id, brand_name, order_count, unit_count,
  gross_sales, net_sales,
  {duck_ratio('net_sales', 'order_count', 2, 2, 0, 'DECIMAL(28,2)')} AS avg_order_value
FROM (
  SELECT s.store_id, s.store_name, s.store_type, b.brand_id, b.brand_name,
    CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
    CAST(sum(i.quantity) AS BIGINT) AS unit_count,
    CAST(sum(i.gross_amount) AS DECIMAL(28,2)) AS gross_sales,
    CAST(sum(i.net_amount) AS DECIMAL(28,2)) AS net_sales
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  JOIN stg_stores s ON o.store_id = s.store_id JOIN stg_brands b ON s.brand_id = b.brand_id
  WHERE {_KEPT_SQL}
  GROUP BY s.store_id, s.store_name, s.store_type, b.brand_id, b.brand_name) t
"""
STORE_PERFORMANCE_SQL = with_staged(STORE_PERFORMANCE_BODY)

INVENTORY_AVAILABILITY_BODY = """
SELECT v.inventory_id, v.snapshot_date, s.store_id, s.store_name, s.store_type, b.brand_id,
  b.brand_name, p.product_id, p.sku, p.product_name, p.category, v.quantity_on_hand,
  v.quantity_reserved, v.quantity_available,
  coalesce(v.quantity_available > 0, false) AS is_available
FROM stg_inventory v JOIN stg_stores s ON v.store_id = s.store_id
JOIN stg_products p ON v.product_id = p.product_id JOIN stg_brands b ON s.brand_id = b.brand_id
"""
INVENTORY_AVAILABILITY_SQL = with_staged(INVENTORY_AVAILABILITY_BODY)

PRODUCT_RETURN_RATES_BODY = f"""
SELECT product_id, sku, product_name, category, brand_id, brand_name, units_sold,
  units_returned, net_sales, return_amount,
  {duck_ratio('units_returned', 'units_sold', 4, 0, 0, 'DECIMAL(28,4)')} AS return_rate
FROM (
  SELECT p.product_id, p.sku, p.product_name, p.category, p.brand_id, b.brand_name,
    CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
    CAST(coalesce(r.units_returned, 0) AS BIGINT) AS units_returned,
    CAST(coalesce(s.net_sales, 0) AS DECIMAL(28,2)) AS net_sales,
    CAST(coalesce(r.return_amount, 0) AS DECIMAL(28,2)) AS return_amount
  FROM stg_products p JOIN stg_brands b ON p.brand_id = b.brand_id
  LEFT JOIN (SELECT i.product_id, sum(i.quantity) AS units_sold, sum(i.net_amount) AS net_sales
             FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
             WHERE {_KEPT_SQL} GROUP BY i.product_id) s ON s.product_id = p.product_id
  LEFT JOIN (SELECT product_id, sum(quantity_returned) AS units_returned,
               sum(return_amount) AS return_amount
             FROM stg_returns GROUP BY product_id) r ON r.product_id = p.product_id) t
"""
PRODUCT_RETURN_RATES_SQL = with_staged(PRODUCT_RETURN_RATES_BODY)

SALES_RECONCILIATION_SQL = with_staged(f"""
SELECT mart_name, total_units, total_net_sales,
  CAST(total_units - first_value(total_units) OVER (ORDER BY ord) AS BIGINT) AS units_diff,
  CAST(total_net_sales - first_value(total_net_sales) OVER (ORDER BY ord) AS DECIMAL(38,2))
    AS net_sales_diff
FROM (
  SELECT 0 AS ord, 'daily_sales' AS mart_name, CAST(coalesce(sum(unit_count), 0) AS BIGINT)
    AS total_units, CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,2)) AS total_net_sales FROM ds
  UNION ALL
  SELECT 1, 'store_performance', CAST(coalesce(sum(unit_count), 0) AS BIGINT),
    CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,2)) FROM sp
  UNION ALL
  SELECT 2, 'product_return_rates', CAST(coalesce(sum(units_sold), 0) AS BIGINT),
    CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,2)) FROM pr) t
""", ctes=f"ds AS ({DAILY_SALES_BODY}), sp AS ({STORE_PERFORMANCE_BODY}), "
          f"pr AS ({PRODUCT_RETURN_RATES_BODY})")
