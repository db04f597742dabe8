"""Daily-sales time series: year-to-date totals, 7-day averages, ISO-week growth,
gap-free calendars, store anomalies and a monthly rollup with subtotals.

The series are built from daily sales over current versions, whose size grows
with the number of days, brands and channels rather than with the number of
lines, so every window here is partitioned by brand or store and bounded by the
length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlake.functions.arith import exact_ratio
from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.scalars import with_scalars
from merchlake.plans import marts
from merchlake.plans.staging import duck_ratio, with_staged

MONEY = "decimal(38,2)"


def current_daily_sales(cur_items: DataFrame, cur_orders: DataFrame, stores: DataFrame,
                        brands: DataFrame) -> DataFrame:
    """Daily sales over current lines and orders and distinct stores and brands."""
    return marts.daily_sales(cur_items, cur_orders, stores.distinct(), brands.distinct())


def daily_sales_running_totals(daily: DataFrame) -> DataFrame:
    """Year-to-date net sales per brand and channel over order dates."""
    d = daily.filter(F.col("order_date").isNotNull() & F.col("brand_id").isNotNull()
                     & F.col("channel").isNotNull())
    w = (Window.partitionBy("brand_id", "channel", F.year("order_date"))
         .orderBy(F.unix_date("order_date")).rangeBetween(Window.unboundedPreceding, 0))
    return d.select("order_date", "brand_id", "channel", "net_sales",
                    F.sum(F.coalesce(F.col("net_sales"), F.lit(0))).over(w).cast(MONEY)
                    .alias("ytd_net_sales"))


def _brand_days(daily: DataFrame) -> DataFrame:
    d = daily.filter(F.col("order_date").isNotNull() & F.col("brand_id").isNotNull())
    return d.groupBy("brand_id", "order_date").agg(
        F.sum(F.coalesce(F.col("order_count"), F.lit(0))).cast("bigint").alias("order_count"),
        F.sum(F.coalesce(F.col("net_sales"), F.lit(0))).cast(MONEY).alias("net_sales"))


def daily_sales_moving_average(daily: DataFrame) -> DataFrame:
    """Net sales per brand and day with a trailing seven-calendar-day average."""
    bd = _brand_days(daily)
    w = (Window.partitionBy("brand_id").orderBy(F.unix_date("order_date"))
         .rangeBetween(-6, 0))
    avg = F.round(F.sum("net_sales").over(w) / F.lit(7), 2).cast(MONEY)
    return bd.select("brand_id", "order_date", "net_sales", avg.alias("net_sales_7d_avg"))


def iso_week_label(c: F.Column) -> F.Column:
    """ISO-8601 week of a date, written like 2024-W01 with the ISO week-year."""
    thursday = F.date_add(c, 3 - F.weekday(c))
    return F.concat(F.year(thursday).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(c).cast("string"), 2, "0"))


def week_over_week_sales(daily: DataFrame) -> DataFrame:
    """Net sales per brand and ISO week with the previous week's sales and growth."""
    d = daily.filter(F.col("order_date").isNotNull() & F.col("brand_id").isNotNull())
    monday = F.date_sub(F.col("order_date"), F.weekday(F.col("order_date")))
    weekly = d.groupBy("brand_id", monday.alias("_monday")).agg(
        F.sum(F.coalesce(F.col("net_sales"), F.lit(0))).cast(MONEY).alias("net_sales"))
    w = Window.partitionBy("brand_id").orderBy("_monday")
    prev_monday = F.lag("_monday").over(w)
    prev_sales = F.lag("net_sales").over(w)
    out = weekly.select("brand_id", iso_week_label(F.col("_monday")).alias("week"), "net_sales",
                        F.when(prev_monday == F.date_sub(F.col("_monday"), 7), prev_sales)
                        .cast(MONEY).alias("previous_net_sales"))
    growth = exact_ratio(F.col("net_sales") - F.col("previous_net_sales"),
                         F.col("previous_net_sales"), 4, "decimal(38,4)")
    return out.withColumn("growth", growth)


def daily_sales_calendar(daily: DataFrame) -> DataFrame:
    """Gap-free daily series per brand over the whole span, zero for days without sales."""
    bd = _brand_days(daily)
    span = bd.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    brands = with_scalars(bd.select("brand_id").distinct(), span)
    grid = brands.select("brand_id", F.explode(F.sequence("_lo", "_hi")).alias("calendar_date"))
    j = grid.join(bd.withColumnRenamed("order_date", "calendar_date"),
                  ["brand_id", "calendar_date"], "left")
    return j.select("brand_id", "calendar_date",
                    F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
                    F.coalesce("net_sales", F.lit(0).cast(MONEY)).alias("net_sales"))


def store_sales_anomalies(lines: DataFrame, window_days: int = 28,
                          threshold: float = 3.0) -> DataFrame:
    """Store-days whose net sales lie more than ``threshold`` standard deviations from the
    store's previous ``window_days`` days (days without sales count as zero)."""
    daily = (lines.filter(F.col("order_date").isNotNull() & F.col("store_id").isNotNull())
             .groupBy("store_id", "order_date")
             .agg(F.sum(F.coalesce(F.col("net_amount"), F.lit(0))).cast("decimal(28,2)")
                  .alias("net_sales")))
    day = F.unix_date("order_date")
    w = Window.partitionBy("store_id").orderBy(day).rangeBetween(-window_days, -1)
    first = F.min("order_date").over(Window.partitionBy("store_id"))
    # Window sums are exact decimals, converted once, so results do not depend on
    # the order in which rows are added.
    x = F.col("net_sales").cast("double")
    s1 = F.coalesce(F.sum("net_sales").over(w), F.lit(0)).cast("double")
    # n * sum(x * x) - sum(x) ** 2 in whole cents: exactly zero for a constant baseline.
    cents = (F.col("net_sales") * 100).cast("decimal(18,0)")
    total = F.coalesce(F.sum(cents).over(w), F.lit(0)).cast("decimal(19,0)")
    squares = F.coalesce(F.sum((cents * cents).cast("decimal(34,0)")).over(w), F.lit(0)).cast("decimal(35,0)")
    spread = (squares * window_days).cast("decimal(38,0)") - (total * total).cast("decimal(38,0)")
    scored = daily.select("store_id", "order_date", "net_sales",
                          (s1 / window_days).alias("baseline_mean"),
                          (F.sqrt(spread.cast("double")) / (100 * window_days)).alias("baseline_sd"),
                          F.datediff("order_date", first).alias("_age"))
    scored = scored.withColumn("z_score", (x - F.col("baseline_mean")) / F.col("baseline_sd"))
    return (scored.filter((F.col("_age") >= window_days) & (F.col("baseline_sd") > 0)
                          & (F.abs("z_score") > threshold))
            .select("store_id", "order_date", "net_sales", "baseline_mean", "baseline_sd",
                    "z_score"))


def monthly_sales_rollup(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders and net sales by month, store brand and channel with rollup subtotals.

    Lines are first summed per order (an order has one month, store and channel),
    so the four grouping sets expand orders, not lines.
    """
    per_order = lines.groupBy("order_id", "store_id", "channel", "order_date").agg(
        F.sum("net_amount").alias("_net"))
    st = broadcast_if_small(stores.distinct().select("store_id", "brand_id"))
    o = per_order.join(st, "store_id").withColumn(
        "order_month", F.date_format("order_date", "yyyy-MM"))
    agg = o.rollup("order_month", "brand_id", "channel").agg(
        (F.grouping("order_month") + F.grouping("brand_id") + F.grouping("channel"))
        .cast("int").alias("grouping_level"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("_net").cast("decimal(28,2)").alias("net_sales"))
    return agg.select("grouping_level", "order_month", "brand_id", "channel", "order_count",
                      "net_sales")


# --- The series written for DuckDB over the landed tables (independent check) ---

CURRENT_DAILY_SALES_BODY = """
SELECT o.order_date, b.brand_id, b.brand_name, o.channel,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
  CAST(sum(i.quantity) AS BIGINT) AS unit_count,
  CAST(sum(i.net_amount) AS DECIMAL(28,2)) AS net_sales
FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
JOIN dist_stores s ON o.store_id = s.store_id
JOIN (SELECT DISTINCT * FROM stg_brands) b ON s.brand_id = b.brand_id
WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
GROUP BY o.order_date, b.brand_id, b.brand_name, o.channel
"""
_CTE = f"ids AS ({CURRENT_DAILY_SALES_BODY})"

DAILY_SALES_RUNNING_TOTALS_SQL = with_staged("""
SELECT order_date, brand_id, channel, net_sales,
  CAST(sum(coalesce(net_sales, 0)) OVER (PARTITION BY brand_id, channel, year(order_date)
       ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(38,2)) AS ytd_net_sales
FROM ids WHERE order_date IS NOT NULL AND brand_id IS NOT NULL AND channel IS NOT NULL
""", ctes=_CTE)

_BRAND_DAYS = """bd AS (SELECT brand_id, order_date,
  CAST(sum(coalesce(order_count, 0)) AS BIGINT) AS order_count,
  CAST(sum(coalesce(net_sales, 0)) AS DECIMAL(38,2)) AS net_sales
  FROM ids WHERE order_date IS NOT NULL AND brand_id IS NOT NULL GROUP BY brand_id, order_date)"""

DAILY_SALES_MOVING_AVERAGE_SQL = with_staged(f"""
SELECT brand_id, order_date, net_sales,
  {duck_ratio('(SELECT sum(b2.net_sales) FROM bd b2 WHERE b2.brand_id = bd.brand_id AND b2.order_date BETWEEN bd.order_date - 6 AND bd.order_date)', '7', 2, 2, 0, 'DECIMAL(38,2)')}
    AS net_sales_7d_avg
FROM bd
""", ctes=f"{_CTE}, {_BRAND_DAYS}")

WEEK_OVER_WEEK_SALES_SQL = with_staged(f"""
SELECT brand_id, week, net_sales, previous_net_sales,
  {duck_ratio('net_sales - previous_net_sales', 'previous_net_sales', 4, 2, 2, 'DECIMAL(38,4)')}
    AS growth
FROM (
  SELECT w.brand_id, strftime(w.monday, '%G-W%V') AS week, w.net_sales,
    CAST(p.net_sales AS DECIMAL(38,2)) AS previous_net_sales
  FROM wk w LEFT JOIN wk p ON p.brand_id = w.brand_id AND p.monday = w.monday - 7) t
""", ctes=f"{_CTE}, wk AS (SELECT brand_id, CAST(date_trunc('week', order_date) AS DATE) AS monday, "
          "CAST(sum(coalesce(net_sales, 0)) AS DECIMAL(38,2)) AS net_sales FROM ids "
          "WHERE order_date IS NOT NULL AND brand_id IS NOT NULL GROUP BY 1, 2)")

DAILY_SALES_CALENDAR_SQL = with_staged("""
SELECT b.brand_id, CAST(d.calendar_date AS DATE) AS calendar_date,
  CAST(coalesce(bd.order_count, 0) AS BIGINT) AS order_count,
  CAST(coalesce(bd.net_sales, 0) AS DECIMAL(38,2)) AS net_sales
FROM (SELECT DISTINCT brand_id FROM bd) b
CROSS JOIN (SELECT unnest(generate_series((SELECT min(order_date) FROM bd),
                                          (SELECT max(order_date) FROM bd),
                                          INTERVAL 1 DAY)) AS calendar_date) d
LEFT JOIN bd ON bd.brand_id = b.brand_id AND bd.order_date = CAST(d.calendar_date AS DATE)
""", ctes=f"{_CTE}, {_BRAND_DAYS}")

STORE_SALES_ANOMALIES_SQL = with_staged("""
SELECT store_id, order_date, net_sales, baseline_mean, baseline_sd,
  (CAST(net_sales AS DOUBLE) - baseline_mean) / baseline_sd AS z_score
FROM (
  SELECT store_id, order_date, net_sales, CAST(total AS DOUBLE) / 2800 AS baseline_mean,
    sqrt(CAST(28 * squares - total * total AS DOUBLE)) / 2800 AS baseline_sd, age
  FROM (
    SELECT store_id, order_date, net_sales,
      coalesce(sum(cents) OVER before, 0)::HUGEINT AS total,
      coalesce(sum(cents * cents) OVER before, 0)::HUGEINT AS squares,
      order_date - min(order_date) OVER (PARTITION BY store_id) AS age
    FROM (SELECT *, CAST(net_sales * 100 AS HUGEINT) AS cents FROM sd)
    WINDOW before AS (PARTITION BY store_id ORDER BY order_date
                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)))
WHERE age >= 28 AND baseline_sd > 0
  AND abs((CAST(net_sales AS DOUBLE) - baseline_mean) / baseline_sd) > 3
""", ctes="sd AS (SELECT store_id, order_date, CAST(sum(coalesce(net_amount, 0)) AS DECIMAL(28,2)) "
          "AS net_sales FROM kept_lines WHERE order_date IS NOT NULL AND store_id IS NOT NULL "
          "GROUP BY store_id, order_date)")

MONTHLY_SALES_ROLLUP_SQL = with_staged("""
SELECT CAST(grouping(order_month) + grouping(brand_id) + grouping(channel) AS INTEGER)
    AS grouping_level,
  order_month, brand_id, channel, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_sales
FROM (SELECT k.order_id, strftime(k.order_date, '%Y-%m') AS order_month, s.brand_id, k.channel,
        k.net_amount
      FROM kept_lines k JOIN dist_stores s ON s.store_id = k.store_id) t
GROUP BY ROLLUP (order_month, brand_id, channel)
""")
