"""Sales-line reports: kept lines, markdowns, discount depth, gross margin, channel mix,
top products, basket sizes, returns breakdowns and arrival delays.

A kept line is the current version of an order line whose current order has a
known status other than exactly 'cancelled'. Reports that need product
attributes first aggregate lines to (product, ...) granularity and only then
join the catalogue, so the best-selling product is combined on the map side
instead of forming one huge join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlake.functions.arith import exact_ratio
from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.topk import top_k_per_group
from merchlake.plans.marts import kept_status
from merchlake.plans.staging import duck_ratio, with_staged

MONEY_SUM = "decimal(28,2)"


def kept_lines(cur_items: DataFrame, cur_orders: DataFrame) -> DataFrame:
    """Current lines of current orders whose status is kept, with the order's attributes."""
    orders = cur_orders.filter(kept_status()).select(
        "order_id", "customer_id", "store_id", "channel", "order_date", "order_status")
    return cur_items.join(orders, "order_id")


def _month(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def markdown_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: kept lines, lines charged below list price and mean markdown depth.

    A product has one list price L, so the mean of (L - c) / L over its M
    marked-down lines is (M * L - sum c) / (M * L): both parts are exact decimal
    sums, and the result does not depend on the order rows are added in.
    Lines are first counted per (product, charged price).
    """
    per_price = (lines.filter(F.col("unit_price").isNotNull())
                 .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    lp = products.select("product_id", F.col("unit_price").alias("_list")) \
        .filter(F.col("_list").isNotNull() & (F.col("_list") > 0))
    j = per_price.join(broadcast_if_small(lp), "product_id")
    below = F.col("unit_price") < F.col("_list")
    agg = j.groupBy("product_id", "_list").agg(
        F.sum("_n").alias("lines_total"),
        F.coalesce(F.sum(F.when(below, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("lines_marked_down"),
        F.sum(F.when(below, F.col("unit_price") * F.col("_n"))).alias("_charged"))
    marked_list = F.col("_list") * F.col("lines_marked_down")
    depth = ((marked_list - F.col("_charged")).cast("double") / marked_list.cast("double"))
    return agg.select("product_id", F.col("lines_total").cast("bigint"), "lines_marked_down",
                      F.when(F.col("lines_marked_down") > 0, depth).alias("avg_markdown_pct"))


def discount_depth_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Gross sales, discounts and discount rate per product category and month."""
    per = (lines.withColumn("order_month", _month("order_date"))
           .groupBy("product_id", "order_month").agg(
               F.sum("gross_amount").alias("_g"), F.sum("discount_amount").alias("_d"),
               F.count_if(F.col("discount_amount") > 0).alias("_dl")))
    cat = broadcast_if_small(products.select("product_id", "category"))
    j = per.join(cat, "product_id")
    agg = j.groupBy("category", "order_month").agg(
        F.coalesce(F.sum("_g"), F.lit(0)).cast(MONEY_SUM).alias("gross_sales"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast(MONEY_SUM).alias("total_discount"),
        F.sum("_dl").cast("bigint").alias("discounted_lines"))
    return agg.withColumn("discount_rate",
                          exact_ratio("total_discount", "gross_sales", 4, "decimal(20,4)"))


def product_gross_margin(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net sales, cost of goods and gross margin per product."""
    per = lines.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"),
                                          F.sum("net_amount").alias("_net"))
    cost = broadcast_if_small(products.select("product_id", "unit_cost"))
    j = per.join(cost, "product_id")
    net = F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY_SUM)
    cogs = (F.col("units_sold") * F.col("unit_cost")).cast("decimal(38,2)")
    out = j.select("product_id", "units_sold", net.alias("net_sales"), cogs.alias("cost_of_goods"))
    out = out.withColumn("gross_margin",
                         (F.col("net_sales") - F.col("cost_of_goods")).cast("decimal(38,2)"))
    return out.withColumn("margin_rate",
                          exact_ratio("gross_margin", "net_sales", 4, "decimal(20,4)"))


def channel_mix_by_store(lines: DataFrame) -> DataFrame:
    """Share of each store's net sales taken by each channel."""
    per = (lines.filter(F.col("store_id").isNotNull()).groupBy("store_id", "channel").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.coalesce(F.col("net_amount"), F.lit(0))).cast(MONEY_SUM).alias("net_sales")))
    store_total = F.sum("net_sales").over(Window.partitionBy("store_id"))
    return per.withColumn("channel_share",
                          exact_ratio(F.col("net_sales"), store_total, 4, "decimal(20,4)"))


def top_products_by_brand(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by net sales within each product brand."""
    per = (lines.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY_SUM).alias("net_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold")))
    pb = products.select("product_id", "brand_id").filter(F.col("brand_id").isNotNull())
    j = per.join(pb, "product_id")
    ranked = top_k_per_group(j, ["brand_id"], [F.col("net_sales").desc(),
                                               F.col("product_id").asc()], k, "sales_rank",
                             salt_col="product_id")
    return ranked.select("brand_id", "sales_rank", "product_id", "net_sales", "units_sold")


def basket_size_distribution(cur_orders: DataFrame, cur_items: DataFrame) -> DataFrame:
    """Kept orders by units in the basket (NULL quantities as 0), with each size's share."""
    per_order = (cur_items.groupBy("order_id")
                 .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("basket_units")))
    orders = cur_orders.filter(kept_status()).select("order_id")
    sizes = orders.join(per_order, "order_id").groupBy("basket_units").agg(
        F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy(F.lit(1)))
    return sizes.select(F.col("basket_units").cast("bigint"), "order_count",
                        exact_ratio(F.col("order_count"), total, 6, "decimal(12,6)",
                                    num_type="decimal(20,0)", den_type="decimal(20,0)")
                        .alias("share"))


def return_reason_breakdown(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Returns, units and refunds per category and reason, with the reason's share."""
    per = returns.groupBy("product_id", "return_reason").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity_returned").alias("_q"),
        F.sum("return_amount").alias("_r"))
    j = per.join(broadcast_if_small(products.select("product_id", "category")), "product_id")
    agg = j.groupBy("category", "return_reason").agg(
        F.sum("_n").cast("bigint").alias("return_count"),
        F.sum("_q").cast("bigint").alias("units_returned"),
        F.sum("_r").cast(MONEY_SUM).alias("refund_total"))
    cat_total = F.sum("return_count").over(Window.partitionBy("category"))
    return agg.withColumn("share_of_category",
                          exact_ratio(F.col("return_count"), cat_total, 4, "decimal(10,4)",
                                      num_type="decimal(20,0)", den_type="decimal(20,0)"))


def return_lag_distribution(returns: DataFrame, cur_orders: DataFrame) -> DataFrame:
    """Returns per whole-day lag between order and return, with the cumulative share."""
    j = (returns.select("order_id", "return_date")
         .join(cur_orders.select("order_id", "order_date"), "order_id")
         .filter(F.col("order_date").isNotNull() & F.col("return_date").isNotNull()))
    lags = j.groupBy(F.datediff("return_date", "order_date").cast("int").alias("lag_days")) \
        .agg(F.count(F.lit(1)).alias("return_count"))
    # One row per distinct lag in days: a small, bounded table.
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("return_count").over(Window.partitionBy(F.lit(1)))
    return lags.select("lag_days", "return_count",
                       exact_ratio(F.sum("return_count").over(upto), total, 4, "decimal(10,4)",
                                   num_type="decimal(20,0)", den_type="decimal(20,0)")
                       .alias("cumulative_share"))


def over_returned_lines(returns: DataFrame, cur_items: DataFrame) -> DataFrame:
    """Lines whose returns together exceed the quantity bought or the line's net."""
    per = returns.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum("quantity_returned").alias("quantity_returned"),
        F.coalesce(F.sum("return_amount"), F.lit(0)).cast(MONEY_SUM).alias("refund_total"))
    line = cur_items.select("order_item_id", F.col("quantity").alias("quantity_bought"),
                            F.col("net_amount").alias("line_net"),
                            F.lit(True).alias("_found"))
    j = per.join(line, "order_item_id", "left")
    bad = (F.col("_found").isNull() | F.col("quantity_bought").isNull()
           | F.col("line_net").isNull()
           | F.coalesce(F.col("quantity_returned") > F.col("quantity_bought"), F.lit(False))
           | (F.col("refund_total") > F.col("line_net")))
    return j.filter(bad).select("order_item_id", "return_count", "quantity_returned",
                                "refund_total", "quantity_bought", "line_net")


def late_arrival_report(orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Rows, late rows (over two days) and the largest delay per table and business date."""
    order_dates = (orders.filter(F.col("order_date").isNotNull()).groupBy("order_id")
                   .agg(F.max("order_date").alias("_bd")))
    parts = [
        orders.select(F.lit("order_headers").alias("table_name"),
                      F.col("order_date").alias("business_date"), "loaded_at"),
        items.select("order_id", "loaded_at").join(order_dates, "order_id")
        .select(F.lit("order_items").alias("table_name"), F.col("_bd").alias("business_date"),
                "loaded_at"),
        returns.select(F.lit("order_returns").alias("table_name"),
                       F.col("return_date").alias("business_date"), "loaded_at"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]) \
        .filter(F.col("business_date").isNotNull())
    delay = F.datediff(F.to_date("loaded_at"), F.col("business_date"))
    return rows.groupBy("table_name", "business_date").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(delay > 2).alias("rows_late"),
        F.max(delay).cast("int").alias("max_delay_days"))


# --- The reports written for DuckDB over the landed tables (independent check) ---

MARKDOWN_REPORT_SQL = with_staged("""
SELECT product_id, lines_total, lines_marked_down,
  CASE WHEN lines_marked_down > 0 THEN
    CAST(list_price * lines_marked_down - charged AS DOUBLE)
      / CAST(list_price * lines_marked_down AS DOUBLE) END AS avg_markdown_pct
FROM (SELECT k.product_id, any_value(p.unit_price) AS list_price,
        CAST(count(*) AS BIGINT) AS lines_total,
        CAST(count(*) FILTER (WHERE k.unit_price < p.unit_price) AS BIGINT) AS lines_marked_down,
        sum(k.unit_price) FILTER (WHERE k.unit_price < p.unit_price) AS charged
      FROM kept_lines k JOIN stg_products p ON p.product_id = k.product_id
      WHERE k.unit_price IS NOT NULL AND p.unit_price IS NOT NULL AND p.unit_price > 0
      GROUP BY k.product_id) t
""")

DISCOUNT_DEPTH_BY_CATEGORY_SQL = with_staged(f"""
SELECT category, order_month, gross_sales, total_discount, discounted_lines,
  {duck_ratio('total_discount', 'gross_sales', 4, 2, 2, 'DECIMAL(20,4)')} AS discount_rate
FROM (SELECT p.category, strftime(k.order_date, '%Y-%m') AS order_month,
        CAST(coalesce(sum(k.gross_amount), 0) AS DECIMAL(28,2)) AS gross_sales,
        CAST(coalesce(sum(k.discount_amount), 0) AS DECIMAL(28,2)) AS total_discount,
        CAST(count(*) FILTER (WHERE k.discount_amount > 0) AS BIGINT) AS discounted_lines
      FROM kept_lines k JOIN stg_products p ON p.product_id = k.product_id
      GROUP BY p.category, strftime(k.order_date, '%Y-%m')) t
""")

PRODUCT_GROSS_MARGIN_SQL = with_staged(f"""
SELECT product_id, units_sold, net_sales, cost_of_goods,
  CAST(net_sales - cost_of_goods AS DECIMAL(38,2)) AS gross_margin,
  {duck_ratio('net_sales - cost_of_goods', 'net_sales', 4, 2, 2, 'DECIMAL(20,4)')}
    AS margin_rate
FROM (SELECT k.product_id, CAST(sum(k.quantity) AS BIGINT) AS units_sold,
        CAST(coalesce(sum(k.net_amount), 0) AS DECIMAL(28,2)) AS net_sales,
        CAST(sum(k.quantity) * any_value(p.unit_cost) AS DECIMAL(38,2)) AS cost_of_goods
      FROM kept_lines k JOIN stg_products p ON p.product_id = k.product_id
      GROUP BY k.product_id) t
""")

CHANNEL_MIX_BY_STORE_SQL = with_staged(f"""
SELECT store_id, channel, order_count, net_sales,
  {duck_ratio('net_sales', 'sum(net_sales) OVER (PARTITION BY store_id)', 4, 2, 2,
              'DECIMAL(20,4)')} AS channel_share
FROM (SELECT store_id, channel, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
        CAST(sum(coalesce(net_amount, 0)) AS DECIMAL(28,2)) AS net_sales
      FROM kept_lines WHERE store_id IS NOT NULL GROUP BY store_id, channel) t
""")

TOP_PRODUCTS_BY_BRAND_SQL = with_staged("""
SELECT brand_id, sales_rank, product_id, net_sales, units_sold FROM (
  SELECT p.brand_id, CAST(row_number() OVER (PARTITION BY p.brand_id
           ORDER BY s.net_sales DESC, s.product_id ASC) AS INTEGER) AS sales_rank,
    s.product_id, s.net_sales, s.units_sold
  FROM (SELECT product_id, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS net_sales,
          CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
        FROM kept_lines WHERE product_id IS NOT NULL GROUP BY product_id) s
  JOIN stg_products p ON p.product_id = s.product_id WHERE p.brand_id IS NOT NULL) r
WHERE sales_rank <= 10
""")

BASKET_SIZE_DISTRIBUTION_SQL = with_staged(f"""
SELECT basket_units, order_count,
  {duck_ratio('order_count', 'sum(order_count) OVER ()', 6, 0, 0, 'DECIMAL(12,6)')} AS share
FROM (SELECT CAST(basket_units AS BIGINT) AS basket_units, CAST(count(*) AS BIGINT) AS order_count
      FROM (SELECT i.order_id, sum(coalesce(i.quantity, 0)) AS basket_units
            FROM cur_items i JOIN cur_orders o ON o.order_id = i.order_id
            WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
            GROUP BY i.order_id) b
      GROUP BY basket_units) t
""")

RETURN_REASON_BREAKDOWN_SQL = with_staged(f"""
SELECT category, return_reason, return_count, units_returned, refund_total,
  {duck_ratio('return_count', 'sum(return_count) OVER (PARTITION BY category)', 4, 0, 0,
              'DECIMAL(10,4)')} AS share_of_category
FROM (SELECT p.category, r.return_reason, CAST(count(*) AS BIGINT) AS return_count,
        CAST(sum(r.quantity_returned) AS BIGINT) AS units_returned,
        CAST(sum(r.return_amount) AS DECIMAL(28,2)) AS refund_total
      FROM stg_returns r JOIN stg_products p ON p.product_id = r.product_id
      GROUP BY p.category, r.return_reason) t
""")

RETURN_LAG_DISTRIBUTION_SQL = with_staged(f"""
SELECT lag_days, return_count,
  {duck_ratio('sum(return_count) OVER (ORDER BY lag_days)', 'sum(return_count) OVER ()', 4, 0, 0,
              'DECIMAL(10,4)')} AS cumulative_share
FROM (SELECT CAST(r.return_date - o.order_date AS INTEGER) AS lag_days,
        CAST(count(*) AS BIGINT) AS return_count
      FROM stg_returns r JOIN cur_orders o ON o.order_id = r.order_id
      WHERE r.return_date IS NOT NULL AND o.order_date IS NOT NULL
      GROUP BY 1) t
""")

OVER_RETURNED_LINES_SQL = with_staged("""
SELECT r.order_item_id, r.return_count, r.quantity_returned, r.refund_total,
  i.quantity AS quantity_bought, i.net_amount AS line_net
FROM (SELECT order_item_id, CAST(count(*) AS BIGINT) AS return_count,
        CAST(sum(quantity_returned) AS BIGINT) AS quantity_returned,
        CAST(coalesce(sum(return_amount), 0) AS DECIMAL(28,2)) AS refund_total
      FROM stg_returns GROUP BY order_item_id) r
LEFT JOIN cur_items i ON i.order_item_id = r.order_item_id
WHERE i.order_item_id IS NULL OR i.quantity IS NULL OR i.net_amount IS NULL
  OR r.quantity_returned > i.quantity OR r.refund_total > i.net_amount
""")

LATE_ARRIVAL_REPORT_SQL = with_staged("""
SELECT table_name, business_date, CAST(count(*) AS BIGINT) AS rows_total,
  CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - business_date > 2) AS BIGINT) AS rows_late,
  CAST(max(CAST(loaded_at AS DATE) - business_date) AS INTEGER) AS max_delay_days
FROM (
  SELECT 'order_headers' AS table_name, order_date AS business_date, loaded_at FROM stg_orders
  UNION ALL
  SELECT 'order_items', d.bd, i.loaded_at FROM stg_order_items i
  JOIN (SELECT order_id, max(order_date) AS bd FROM stg_orders WHERE order_date IS NOT NULL
        GROUP BY order_id) d ON d.order_id = i.order_id
  UNION ALL
  SELECT 'order_returns', return_date, loaded_at FROM stg_returns) u
WHERE business_date IS NOT NULL
GROUP BY table_name, business_date
""")
