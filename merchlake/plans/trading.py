"""What moved the business: growth of comparable stores, unexplained stock differences, drivers
of the gross margin and the effect of promotions.

Lines are summed by day before anything else, so that joins with costs, stock counts and
promotions meet one row per product or store and day, however often a product was sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlake.functions.arith import exact_ratio
from merchlake.functions.parsing import date_sql, money_sql
from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.scalars import with_scalars
from merchlake.plans.inventory import inventory_snapshot_deltas
from merchlake.plans.marts import kept_status
from merchlake.plans.staging import _d, _m, duck_ratio, with_staged


def _sales_lines(cur_items: DataFrame, cur_orders: DataFrame, *item_columns: str) -> DataFrame:
    """Lines of orders that count as sales and have a date, with store and date."""
    orders = cur_orders.filter(kept_status() & F.col("order_date").isNotNull()).select("order_id", "store_id", "order_date")
    return cur_items.select("order_id", *item_columns).join(orders, "order_id")


def _total(value: Column | str, kind: str) -> Column:
    """Sum without NULLs, 0 when nothing is left."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def comparable_store_sales(cur_items: DataFrame, cur_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales growth per brand over the year before, for stores open in both years.

    New stores add sales without the brand doing any better. A store counts in a month if it was
    open on the first day of that month a year earlier and sold something in both months; a
    store without an opening date never counts. ``total_growth`` covers all stores.
    """
    chain = broadcast_if_small(stores.distinct().select("store_id", "brand_id", "opened_date").filter("brand_id IS NOT NULL"))
    monthly = (_sales_lines(cur_items, cur_orders, "net_amount")
               .groupBy("store_id", F.trunc("order_date", "month").alias("month"))
               .agg(_total("net_amount", "decimal(28,2)").alias("net")).join(chain, "store_id"))
    # Each month's sales count once as this year's and once as the year before's.
    years = monthly.select("store_id", "brand_id", "opened_date", F.explode(F.array(
        F.struct("month", F.col("net").alias("now"), F.lit(None).cast("decimal(28,2)").alias("before")),
        F.struct(F.add_months("month", 12).alias("month"), F.lit(None).cast("decimal(28,2)").alias("now"),
                 F.col("net").alias("before")))).alias("year")).select("store_id", "brand_id", "opened_date", "year.*")
    both = years.groupBy("brand_id", "month", "store_id", "opened_date").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    same = F.expr("now IS NOT NULL AND before IS NOT NULL AND opened_date <= add_months(month, -12)")
    grown = both.groupBy("brand_id", "month").agg(
        F.count_distinct(F.when(same, F.col("store_id"))).alias("comparable_stores"),
        _total(F.when(same, F.col("now")), "decimal(28,2)").alias("net_sales"),
        _total(F.when(same, F.col("before")), "decimal(28,2)").alias("net_sales_year_before"),
        _total("now", "decimal(28,2)").alias("all_now"), _total("before", "decimal(28,2)").alias("all_before"))

    def growth(now: str, before: str) -> Column:
        return F.when(F.col(before) > 0, exact_ratio(F.col(now) - F.col(before), before, 4, "decimal(38,4)"))
    return grown.filter("comparable_stores > 0").select(
        "brand_id", "month", "comparable_stores", "net_sales", "net_sales_year_before",
        growth("net_sales", "net_sales_year_before").alias("growth"), growth("all_now", "all_before").alias("total_growth"))


def stock_reconciliation(inventory: DataFrame, cur_items: DataFrame, cur_orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Each stock count against the one before it, less sales and plus returns since.

    A ``difference`` above 0 shows receipts that were not recorded, below 0 a loss. Returns
    count at the store that sold the order. The first count of a product in a store has
    nothing to compare with and is left out.
    """
    sold = (_sales_lines(cur_items, cur_orders, "product_id", "quantity")
            .groupBy("store_id", "product_id", F.col("order_date").alias("snapshot_date"))
            .agg(F.sum("quantity").alias("sold")))
    returned = (returns.filter("return_date IS NOT NULL").select("order_id", "product_id", "return_date", "quantity_returned")
                .join(cur_orders.select("order_id", "store_id"), "order_id")
                .groupBy("store_id", "product_id", F.col("return_date").alias("snapshot_date"))
                .agg(F.sum("quantity_returned").alias("returned")))
    moved = sold.unionByName(returned, True).filter("store_id IS NOT NULL AND product_id IS NOT NULL")
    # Running totals up to each count: a period's movements are the difference of two of them.
    place = Window.partitionBy("store_id", "product_id").orderBy("snapshot_date")
    counts = (inventory_snapshot_deltas(inventory).withColumn("counted", F.lit(True)).unionByName(moved, True)
              .withColumn("sold", _total_over("sold", place)).withColumn("returned", _total_over("returned", place))
              .filter("counted")
              .withColumn("units_sold", F.col("sold") - F.lag("sold").over(place))
              .withColumn("units_returned", F.col("returned") - F.lag("returned").over(place))
              .filter("previous_snapshot_date IS NOT NULL"))
    expected = F.col("previous_on_hand") - F.col("units_sold") + F.col("units_returned")
    return counts.select("store_id", "product_id", "snapshot_date", "previous_snapshot_date", "previous_on_hand", "units_sold",
                         "units_returned", expected.alias("expected_on_hand"), "quantity_on_hand",
                         (F.col("quantity_on_hand") - expected).alias("difference"))


def _total_over(value: str, place: Window) -> Column:
    return F.coalesce(F.sum(value).over(place), F.lit(0))


def valid_costs(product_costs: DataFrame) -> DataFrame:
    """Unit cost of each product from each day on; later deliveries correct earlier ones."""
    typed = product_costs.selectExpr("product_id", f"{date_sql('valid_from')} AS valid_from", f"{money_sql('unit_cost')} AS unit_cost",
                                     "loaded_at", "cost_id").filter("valid_from IS NOT NULL AND unit_cost IS NOT NULL")
    return typed.groupBy("product_id", "valid_from").agg(F.max_by("unit_cost", F.struct("loaded_at", "cost_id")).alias("unit_cost"))


def margin_lines(cur_items: DataFrame, cur_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with an amount and a positive quantity, with the product's category."""
    lines = _sales_lines(cur_items, cur_orders, "order_item_id", "product_id", "quantity", "net_amount")
    return lines.filter("quantity > 0 AND net_amount IS NOT NULL").join(
        broadcast_if_small(products.select("product_id", "category")), "product_id")


def lines_without_cost(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Lines sold before their product's first known cost, or of products without any."""
    first = costs.groupBy("product_id").agg(F.min("valid_from").alias("costed_from"))
    return lines.join(first, "product_id", "left").filter("costed_from IS NULL OR order_date < costed_from").drop("costed_from")


def margin_change_drivers(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Each quarter's change in gross margin by category, split into price, unit cost and volume.

    ``lines`` come from ``margin_lines`` and ``costs`` from ``valid_costs``; every line is valued
    at the cost in force when it was sold, and lines without one are left out. Price and cost
    effects cover products sold in both quarters; the volume effect is the rest, new and
    discontinued products included.
    """
    daily = lines.groupBy("product_id", "category", "order_date").agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("net"))
    known = Window.partitionBy("product_id").orderBy("order_date")
    valued = (daily.unionByName(costs.withColumnRenamed("valid_from", "order_date"), True)
              .withColumn("unit_cost", F.last("unit_cost", ignorenulls=True).over(known))
              .filter("units IS NOT NULL AND unit_cost IS NOT NULL"))
    number = F.year("order_date") * 4 + F.quarter("order_date") - 1
    sums = valued.groupBy("product_id", "category", number.alias("number")).agg(
        F.sum("units").alias("units"), F.sum("net").cast("decimal(28,2)").alias("net"),
        F.sum(F.col("units") * F.col("unit_cost")).cast("decimal(28,2)").alias("cost"))
    quarter = F.struct("units", "net", "cost")
    none = F.lit(None).cast("struct<units:bigint,net:decimal(28,2),cost:decimal(28,2)>")
    pairs = sums.select("product_id", "category", F.explode(F.array(
        F.struct("number", quarter.alias("now"), none.alias("before")),
        F.struct((F.col("number") + 1).alias("number"), none.alias("now"), quarter.alias("before")))).alias("side"))
    both = pairs.groupBy("product_id", "category", "side.number").agg(
        F.first("side.now", True).alias("now"), F.first("side.before", True).alias("before"))
    # What the units sold now would have brought and cost at the rates of the quarter before.
    old_net, old_cost = (exact_ratio((F.col(f"before.{name}") * F.col("now.units")).cast("decimal(38,2)"), "before.units", 6, "decimal(38,6)")
                         for name in ("net", "cost"))
    changed = both.groupBy("category", "number").agg(
        F.count("now").alias("now"), F.count("before").alias("before"), _total("now.net", "decimal(28,2)").alias("net_sales"),
        _total("now.cost", "decimal(28,2)").alias("cost"),
        (_total("before.net", "decimal(28,2)") - _total("before.cost", "decimal(28,2)")).alias("margin_before"),
        _total(F.col("now.net") - old_net, "decimal(28,2)").alias("price_effect"),
        _total(old_cost - F.col("now.cost"), "decimal(28,2)").alias("cost_effect")).filter("now > 0 AND before > 0")
    return changed.selectExpr(
        "category", "concat(number div 4, '-Q', number % 4 + 1) AS quarter", "net_sales",
        "CAST(net_sales - cost AS DECIMAL(28,2)) AS gross_margin",
        "CAST(net_sales - cost - margin_before AS DECIMAL(28,2)) AS margin_change", "price_effect", "cost_effect",
        "CAST(net_sales - cost - margin_before - price_effect - cost_effect AS DECIMAL(28,2)) AS volume_effect")


def promotion_uplift(promotions: DataFrame, cur_items: DataFrame, cur_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Extra units sold under each promotion, against the equally long time before it.

    What was not promoted shows how the market moved meanwhile; ``uplift_units`` are the units
    beyond that growth. Promotions without a brand or real dates are left out.
    """
    catalogue = broadcast_if_small(products.select("product_id", "brand_id", "category"))
    daily = (_sales_lines(cur_items, cur_orders, "product_id", "quantity", "net_amount").join(catalogue, "product_id")
             .groupBy("order_date", F.col("brand_id").alias("sold_brand"), F.col("category").alias("sold_category"))
             .agg(_total("quantity", "bigint").alias("units"), _total("net_amount", "decimal(28,2)").alias("net")))
    planned = promotions.selectExpr("promotion_id", "brand_id", "category", f"{date_sql('start_date')} AS start_date",
                                    f"{date_sql('end_date')} AS end_date").filter("brand_id IS NOT NULL AND start_date <= end_date")
    # Days outside the sales history hold nothing, however long a promotion is planned for.
    spans = with_scalars(planned, daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))).selectExpr(
        "promotion_id", "brand_id", "category", "first", "last", """inline(array(
            struct(true AS during, start_date AS from, end_date AS until),
            struct(false AS during, date_sub(start_date, datediff(end_date, start_date) + 1) AS from, date_sub(start_date, 1) AS until)))""")
    days = spans.selectExpr("promotion_id", "brand_id", "category", "during", """explode_outer(
        CASE WHEN greatest(from, first) <= least(until, last) AND first IS NOT NULL
             THEN sequence(greatest(from, first), least(until, last)) END) AS order_date""")
    covered = F.expr("sold_brand = brand_id AND (category IS NULL OR sold_category = category)")
    sides = {f"{name}_{when}": _total(F.when(F.col("during") == (when == "during"), F.when(test, F.col(value))), kind)
             for when in ("before", "during") for name, test, value, kind in (
                 ("units", covered, "units", "bigint"), ("net_sales", covered, "net", "decimal(28,2)"),
                 ("market", ~F.coalesce(covered, F.lit(False)), "units", "bigint"))}
    sums = days.join(daily, "order_date", "left").groupBy("promotion_id").agg(*(value.alias(name) for name, value in sides.items()))
    growth = F.when(F.col("market_before") != 0, F.col("market_during").cast("double") / F.col("market_before").cast("double"))
    return sums.select("promotion_id", "units_before", "units_during", "net_sales_during", growth.alias("market_growth"),
                       (F.col("units_during") - F.col("units_before") * growth).alias("uplift_units"))


# --- The same reports written for DuckDB over the landed tables (independent checks) ---

_LINES = "lines AS (SELECT * FROM kept_lines WHERE order_date IS NOT NULL)"

COMPARABLE_STORE_SALES_SQL = with_staged(f"""
SELECT a.brand_id, a.month, count(DISTINCT a.store_id) FILTER (c) AS comparable_stores,
  CAST(coalesce(sum(a.net) FILTER (c), 0) AS DECIMAL(28,2)) AS net_sales,
  CAST(coalesce(sum(a.old) FILTER (c), 0) AS DECIMAL(28,2)) AS net_sales_year_before,
  CASE WHEN sum(a.old) FILTER (c) > 0 THEN {duck_ratio('sum(a.net) FILTER (c) - sum(a.old) FILTER (c)',
                                                       'sum(a.old) FILTER (c)', 4, 2, 2, 'DECIMAL(38,4)')} END AS growth,
  CASE WHEN any_value(t.old) > 0 THEN {duck_ratio('any_value(t.net) - any_value(t.old)', 'any_value(t.old)', 4, 2, 2,
                                                  'DECIMAL(38,4)')} END AS total_growth
FROM (SELECT n.*, o.net AS old, n.opened_date <= n.month - INTERVAL 1 YEAR AS c
      FROM m n JOIN m o ON o.store_id = n.store_id AND o.month = n.month - INTERVAL 1 YEAR) a
JOIN (SELECT n.brand_id, n.month, n.net, o.net AS old FROM b n JOIN b o
      ON o.brand_id = n.brand_id AND o.month = n.month - INTERVAL 1 YEAR) t ON t.brand_id = a.brand_id AND t.month = a.month
GROUP BY a.brand_id, a.month HAVING count(*) FILTER (c) > 0
""", ctes=_LINES + """, m AS (SELECT l.store_id, s.brand_id, s.opened_date, CAST(date_trunc('month', order_date) AS DATE) AS month,
  coalesce(sum(net_amount), 0) AS net FROM lines l JOIN dist_stores s ON s.store_id = l.store_id WHERE s.brand_id IS NOT NULL
  GROUP BY ALL), b AS (SELECT brand_id, month, sum(net) AS net FROM m GROUP BY ALL)""")

STOCK_RECONCILIATION_SQL = with_staged("""
SELECT store_id, product_id, snapshot_date, previous_snapshot_date, previous_on_hand, units_sold, units_returned,
  previous_on_hand - units_sold + units_returned AS expected_on_hand, quantity_on_hand,
  quantity_on_hand - (previous_on_hand - units_sold + units_returned) AS difference
FROM (SELECT d.*,
  CAST(coalesce((SELECT sum(quantity) FROM lines l WHERE l.store_id = d.store_id AND l.product_id = d.product_id
    AND l.order_date > previous_snapshot_date AND l.order_date <= snapshot_date), 0) AS BIGINT) AS units_sold,
  CAST(coalesce((SELECT sum(quantity_returned) FROM stg_returns r JOIN cur_orders o ON o.order_id = r.order_id
    WHERE o.store_id = d.store_id AND r.product_id = d.product_id
    AND r.return_date > previous_snapshot_date AND r.return_date <= snapshot_date), 0) AS BIGINT) AS units_returned
  FROM d WHERE previous_snapshot_date IS NOT NULL) x
""", ctes=_LINES + """, d AS (SELECT store_id, product_id, snapshot_date, quantity_on_hand,
  lag(snapshot_date) OVER w AS previous_snapshot_date, lag(quantity_on_hand) OVER w AS previous_on_hand
  FROM (SELECT * FROM stg_inventory WHERE snapshot_date IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id, snapshot_date ORDER BY inventory_id DESC) = 1) k
  WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date))""")

MARGIN_CHANGE_DRIVERS_SQL = with_staged("""
SELECT n.category, (n.q // 4) || '-Q' || (n.q % 4 + 1) AS quarter, CAST(n.net AS DECIMAL(28,2)) AS net_sales,
  CAST(n.net - n.cost AS DECIMAL(28,2)) AS gross_margin,
  CAST(n.net - n.cost - o.net + o.cost AS DECIMAL(28,2)) AS margin_change,
  coalesce(e.price_effect, 0) AS price_effect, coalesce(e.cost_effect, 0) AS cost_effect
FROM c n JOIN c o ON o.category IS NOT DISTINCT FROM n.category AND o.q = n.q - 1
LEFT JOIN (SELECT a.category, a.q, sum(a.units * (a.net / a.units - b.net / b.units)) AS price_effect,
    sum(a.units * (b.cost / b.units - a.cost / a.units)) AS cost_effect
  FROM p a JOIN p b ON a.product_id = b.product_id AND a.category IS NOT DISTINCT FROM b.category AND b.q = a.q - 1
  GROUP BY ALL) e ON e.category IS NOT DISTINCT FROM n.category AND e.q = n.q
""", ctes=_LINES + f""", costs AS (SELECT * FROM (SELECT cost_id, product_id, loaded_at, {_m('unit_cost')} AS unit_cost,
  {_d('valid_from')} AS valid_from FROM product_costs) t WHERE unit_cost IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY loaded_at DESC, cost_id DESC) = 1),
p AS (SELECT l.product_id, s.category, year(order_date) * 4 + quarter(order_date) - 1 AS q, sum(quantity) AS units,
  sum(net_amount) AS net, sum(quantity * k.unit_cost) AS cost
  FROM lines l JOIN stg_products s ON s.product_id = l.product_id
  ASOF JOIN costs k ON k.product_id = l.product_id AND k.valid_from <= l.order_date
  WHERE quantity > 0 AND net_amount IS NOT NULL GROUP BY ALL),
c AS (SELECT category, q, sum(net) AS net, sum(cost) AS cost FROM p GROUP BY ALL)""")

PROMOTION_UPLIFT_SQL = with_staged("""
SELECT promotion_id, CAST(ub AS BIGINT) AS units_before, CAST(ud AS BIGINT) AS units_during,
  CAST(nd AS DECIMAL(28,2)) AS net_sales_during, CASE WHEN ab <> ub THEN (ad - ud)::DOUBLE / (ab - ub)::DOUBLE END AS market_growth,
  ud - ub * CASE WHEN ab <> ub THEN (ad - ud)::DOUBLE / (ab - ub)::DOUBLE END AS uplift_units
FROM (SELECT promotion_id,
    coalesce(sum(quantity) FILTER (covered AND NOT during), 0) AS ub, coalesce(sum(quantity) FILTER (covered AND during), 0) AS ud,
    coalesce(sum(net_amount) FILTER (covered AND during), 0) AS nd,
    coalesce(sum(quantity) FILTER (NOT during), 0) AS ab, coalesce(sum(quantity) FILTER (during), 0) AS ad
  FROM (SELECT r.promotion_id, l.quantity, l.net_amount, l.order_date >= r.s AS during,
      coalesce(l.brand_id = r.brand_id AND (r.category IS NULL OR l.category = r.category), false) AS covered
    FROM promos r LEFT JOIN sold l ON l.order_date BETWEEN r.s - CAST(r.e - r.s + 1 AS INTEGER) AND r.e) x GROUP BY promotion_id) y
""", ctes=_LINES + f""", sold AS (SELECT l.*, s.brand_id, s.category FROM lines l JOIN stg_products s ON s.product_id = l.product_id),
promos AS (SELECT * FROM (SELECT promotion_id, brand_id, category, {_d('start_date')} AS s, {_d('end_date')} AS e FROM promotions) t
  WHERE brand_id IS NOT NULL AND s <= e)""")
