"""How sales and returns move over time: returns by age of the order, lasting level shifts of
stores, response to price, and bursts in the order feed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.scalars import with_scalars
from merchlake.plans.marts import kept_status
from merchlake.plans.staging import with_staged

CATEGORIES = ["Tops", "Bottoms", "Dresses", "Outerwear", "Accessories"]
#: Weeks that a store's new level must last.
LEAST_RUN = 8
ONE_HOUR = 3600 * 1_000_000


def _sales_lines(cur_items: DataFrame, cur_orders: DataFrame, *item_columns: str) -> DataFrame:
    """Lines of orders that count as sales and have a date, with store and date."""
    orders = cur_orders.filter(kept_status() & F.col("order_date").isNotNull()).select("order_id", "store_id", "order_date")
    return cur_items.select("order_id", *item_columns).join(orders, "order_id")


def return_survival_curves(cur_items: DataFrame, cur_orders: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Share of sold lines not yet returned, by category and days since the order.

    Lines that were ordered recently may still come back. The product-limit estimate counts
    each line only for the days on which it was observed, so they don't pass for kept. A
    line's first return counts; lines first returned before their order date are left out.
    """
    catalogue = broadcast_if_small(products.select("product_id", "category"))
    first = returns.filter("return_date IS NOT NULL").groupBy("order_item_id").agg(F.min("return_date").alias("returned_on"))
    lines = (_sales_lines(cur_items, cur_orders, "order_item_id", "product_id").join(catalogue, "product_id")
             .groupBy("order_item_id", "category", "order_date").count().join(first, "order_item_id", "left"))
    # One row per category, order date and day of return: how long a line was observed follows from these.
    grouped = lines.groupBy("category", "order_date", "returned_on").agg(F.sum("count").alias("lines"))
    as_of = grouped.agg(F.max("order_date").alias("as_of"))
    event = F.col("returned_on").isNotNull() & (F.col("returned_on") <= F.col("as_of"))
    by_day = (with_scalars(grouped, as_of)
              .filter("returned_on IS NULL OR returned_on >= order_date")
              .groupBy("category", F.datediff(F.when(event, F.col("returned_on")).otherwise(F.col("as_of")), "order_date").alias("day"))
              .agg(F.sum("lines").alias("ending"), F.sum(F.when(event, F.col("lines")).otherwise(0)).alias("returned")))
    later = Window.partitionBy("category").orderBy(F.desc("day"))
    events = by_day.withColumn("at_risk", F.sum("ending").over(later)).filter("returned > 0")
    up_to = Window.partitionBy("category").orderBy("day")
    return events.select("category", "day", "at_risk", "returned",
                         F.product(1 - F.col("returned") / F.col("at_risk")).over(up_to).alias("share_kept"))


def find_shifts(values: np.ndarray, least_run: int = LEAST_RUN) -> list[int]:
    """First places of the runs after the first, in the split of ``values`` with the least total cost.

    The cost is the squared deviations from each run's mean plus 3 v ln(n) per shift, where v
    is half the mean squared change from one value to the next. On a tie, fewest shifts win.
    """
    n = len(values)
    if n < 2 * least_run or not np.diff(values).any():
        return []
    penalty = 1.5 * np.mean(np.diff(values) ** 2) * math.log(n)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values ** 2))
    slack = 1e-12 * squares[-1]
    best: list[tuple[float, int, int]] = [(0.0, -1, 0)] + [(math.inf, 0, 0)] * n
    for end in range(least_run, n + 1):
        for start in [0, *range(least_run, end - least_run + 1)]:
            before, shifts, _ = best[start]
            cost = before + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + penalty * (start > 0)
            if cost < best[end][0] - slack or (cost <= best[end][0] + slack and shifts + 1 < best[end][1]):
                best[end] = (cost, shifts + 1, start)
    places, end = [], n
    while end:
        end = best[end][2]
        places.append(end)
    return places[-2::-1]


def sales_level_shifts(cur_items: DataFrame, cur_orders: DataFrame) -> DataFrame:
    """Weeks from which a store's share of all sales stayed on another level.

    Only whole weeks, Monday to Sunday, between the first and last order date count. A store's
    series is as long as the calendar, so one task takes it whole.
    """
    daily = _sales_lines(cur_items, cur_orders, "net_amount").groupBy("store_id", "order_date").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).alias("net"))
    span = daily.agg(F.min("order_date").alias("low"), F.max("order_date").alias("high")).first()
    output = "store_id long, shift_week date, level_before double, level_after double"
    if span["low"] is None:
        return daily.sparkSession.createDataFrame([], output)
    monday = pd.Timestamp(span["low"]) + pd.Timedelta(days=-span["low"].weekday() % 7)
    weeks = (pd.Timestamp(span["high"]) + pd.Timedelta(days=1) - monday).days // 7
    weekly = daily.withColumn("week", F.floor(F.datediff("order_date", F.lit(monday.date())) / 7)).filter(
        F.col("week").between(0, weeks - 1)).groupBy("store_id", "week").agg(F.sum("net").alias("net"))
    total = F.sum("net").over(Window.partitionBy("week"))
    shares = weekly.select("store_id", "week", F.when(total != 0, F.col("net").cast("double") / total.cast("double"))
                           .otherwise(0.0).alias("share"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        series[rows["week"]] = rows["share"]
        starts = [0, *find_shifts(series), weeks]
        levels = [series[a:b].mean() for a, b in zip(starts, starts[1:])]
        mondays = pd.Series([(monday + pd.Timedelta(weeks=start)).date() for start in starts[1:-1]], dtype=object)
        return pd.DataFrame({"store_id": rows["store_id"].iloc[0], "shift_week": mondays,
                             "level_before": levels[:-1], "level_after": levels[1:]})
    return shares.groupBy("store_id").applyInPandas(shifts, output)


def elasticity_from(sums: pd.DataFrame) -> float | None:
    """Coefficient of price from the sums of one category; None if they don't determine it.

    ``kind`` tells the rows apart: ``pair`` has, for months m and k, the sum over products of
    1 / n where both have observations; ``month`` has counts and the sums of x and y;
    ``all`` has the sums of x * x and x * y. x and y are deviations from the product's means.
    """
    months = sorted(sums.loc[sums["kind"] == "month", "m"])
    place = {month: i for i, month in enumerate(months)}
    pairs, month = (sums[sums["kind"] == kind] for kind in ("pair", "month"))
    within = np.zeros((len(months), len(months)))
    within[pairs["m"].map(place), pairs["k"].map(place)] = -pairs["a"]
    at = month["m"].map(place)
    within[at, at] += month["a"]
    x, y = np.zeros(len(months)), np.zeros(len(months))
    x[at], y[at] = month["b"], month["c"]
    total = sums[sums["kind"] == "all"].iloc[0]
    inverse = np.linalg.pinv(within, rcond=1e-10, hermitian=True)
    left = total["a"] - x @ inverse @ x
    return (total["b"] - x @ inverse @ y) / left if left > 1e-9 * max(total["a"], 1e-9) else None


def price_elasticity(cur_items: DataFrame, cur_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Percent by which units sold change per percent of price, in each product category.

    Least squares of ln(units) on ln(price) over products and months, with a constant for each
    product and each month: what makes a product dear or a month busy has no influence. All
    that the fit needs are sums that Spark merges; only months squared of them remain.
    """
    named = F.element_at(F.create_map(*[F.lit(x) for name in CATEGORIES for x in (name.lower(), name)]), F.lower(F.trim("category")))
    catalogue = broadcast_if_small(products.select("product_id", named.alias("category")).filter("category IS NOT NULL"))
    lines = _sales_lines(cur_items.filter("quantity > 0 AND net_amount IS NOT NULL"), cur_orders, "product_id", "quantity", "net_amount")
    seen = (lines.groupBy("product_id", F.expr("year(order_date) * 12 + month(order_date)").alias("m"))
            .agg(F.sum("quantity").cast("double").alias("units"), F.sum("net_amount").cast("double").alias("net"))
            .filter("net > 0").join(catalogue, "product_id")
            .select("category", "product_id", "m", F.log(F.col("net") / F.col("units")).alias("x"), F.log("units").alias("y")))
    of_product = Window.partitionBy("category", "product_id")
    centred = seen.select("category", "product_id", "m", (F.col("x") - F.avg("x").over(of_product)).alias("x"),
                          (F.col("y") - F.avg("y").over(of_product)).alias("y"))
    # Products with observations in the same months are alike here.
    alike = (centred.groupBy("category", "product_id").agg(F.sort_array(F.collect_list("m")).alias("months"))
             .groupBy("category", "months").agg(F.count("*").alias("products")))
    none = F.lit(None).cast("double")
    pairs = (alike.select("category", "months", F.explode("months").alias("m"), (F.col("products") / F.size("months")).alias("a"))
             .select("category", "m", F.explode("months").alias("k"), "a").groupBy("category", "m", "k").agg(F.sum("a").alias("a"))
             .select("category", F.lit("pair").alias("kind"), "m", "k", "a", none.alias("b"), none.alias("c")))
    by_month = centred.groupBy("category", "m").agg(F.count("*").cast("double").alias("a"), F.sum("x").alias("b"), F.sum("y").alias("c"))
    totals = centred.groupBy("category").agg(F.sum(F.col("x") * F.col("x")).alias("a"), F.sum(F.col("x") * F.col("y")).alias("b"))
    products_seen = alike.groupBy("category").agg(F.sum("products").cast("double").alias("c"))
    sums = pairs.unionByName(by_month.select("category", F.lit("month").alias("kind"), "m", F.lit(0).alias("k"), "a", "b", "c")).unionByName(
        totals.join(products_seen, "category").select("category", F.lit("all").alias("kind"), F.lit(0).alias("m"), F.lit(0).alias("k"),
                                                      "a", "b", "c"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"category": [rows["category"].iloc[0]], "products": [int(rows.loc[rows["kind"] == "all", "c"].iloc[0])],
                             "observations": [int(rows.loc[rows["kind"] == "month", "a"].sum())],
                             "elasticity": pd.array([elasticity_from(rows)], "Float64")})
    return sums.groupBy("category").applyInPandas(fit, "category string, products long, observations long, elasticity double")


def delivery_sessions(order_headers: DataFrame) -> DataFrame:
    """Bursts in which each store's order rows were loaded, at most an hour apart.

    Rows of one clock hour are always in one burst. They are summed first, so that the busiest
    store sends no more rows to one task than the calendar has hours.
    """
    at = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    rows = order_headers.select("store_id", "order_id", at.alias("at"), F.floor(at / ONE_HOUR).alias("hour"))
    hours = rows.groupBy("store_id", "hour").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.count("*").alias("n"))
    of_store = Window.partitionBy("store_id").orderBy("hour")
    gap = F.col("low") - F.lag("high").over(of_store)
    numbered = hours.withColumn("gap", gap).withColumn(
        "session", F.sum(F.when(F.col("gap") <= ONE_HOUR, 0).otherwise(1)).over(of_store))
    orders = (rows.select("store_id", "hour", "order_id").distinct().join(numbered.select("store_id", "hour", "session"), ["store_id", "hour"])
              .groupBy("store_id", "session").agg(F.count_distinct("order_id").alias("order_count")))
    sessions = numbered.groupBy("store_id", "session").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("row_count"), F.min_by("gap", "hour").alias("gap"))
    return sessions.join(orders, ["store_id", "session"]).select(
        "store_id", F.timestamp_micros("low").alias("session_start"), F.timestamp_micros("high").alias("session_end"), "row_count",
        "order_count", (F.col("gap") / 1_000_000).alias("gap_before_seconds"))


RETURN_SURVIVAL_CURVES_SQL = with_staged("""
SELECT category, day, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
  product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY day) AS share_kept
FROM (SELECT category, day, returned, sum(ending) OVER (PARTITION BY category ORDER BY day DESC) AS at_risk
      FROM (SELECT category, day, count(*) AS ending, count(*) FILTER (event) AS returned
            FROM (SELECT category, event, CAST(CASE WHEN event THEN r ELSE as_of END - order_date AS INTEGER) AS day
                  FROM (SELECT *, coalesce(r <= as_of, false) AS event FROM observed) WHERE r IS NULL OR r >= order_date)
            GROUP BY category, day))
WHERE returned > 0
""", """
sold AS (SELECT i.order_item_id, p.category, o.order_date FROM cur_items i JOIN cur_orders o ON o.order_id = i.order_id
         JOIN stg_products p ON p.product_id = i.product_id
         WHERE o.order_status <> 'cancelled' AND o.order_date IS NOT NULL),
observed AS (SELECT s.*, (SELECT max(order_date) FROM sold) AS as_of, f.r FROM sold s
             LEFT JOIN (SELECT order_item_id, min(return_date) AS r FROM stg_returns GROUP BY order_item_id) f
               ON f.order_item_id = s.order_item_id)""")

DELIVERY_SESSIONS_SQL = """
WITH marked AS (SELECT *, CAST(loaded_at AS TIMESTAMP) AS t,
    lag(CAST(loaded_at AS TIMESTAMP)) OVER (PARTITION BY store_id ORDER BY loaded_at) AS p FROM order_headers),
numbered AS (SELECT *, sum(CASE WHEN epoch_us(t) - epoch_us(p) <= 3600000000 THEN 0 ELSE 1 END)
    OVER (PARTITION BY store_id ORDER BY t) AS s FROM marked)
SELECT store_id, min(t) AS session_start, max(t) AS session_end, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
  CASE WHEN s > 1 THEN max(epoch_us(t) - epoch_us(p)) FILTER (epoch_us(t) - epoch_us(p) > 3600000000) / 1000000.0 END AS gap_before_seconds
FROM numbered GROUP BY store_id, s
"""
