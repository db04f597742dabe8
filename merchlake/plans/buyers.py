"""Distinct buyers over any range of days, from small stored summaries of single days.

Counts of distinct customers can't be added up over days, but sketches can be merged. One
HyperLogLog sketch per brand and day is stored, a few kilobytes at most; any period is then
answered from the sketches of its days, without the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.operators.joins import broadcast_if_small
from merchlake.operators.merge import BUCKET_COL, read_current, write_version
from merchlake.plans.marts import kept_status

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8 percent.
PRECISION = 14


def store_daily_buyers(cur_orders: DataFrame, stores: DataFrame, path: str) -> None:
    """Store the buyers' sketch of each brand and day in ``cur_orders``.

    Days that are stored already are replaced, and all other days stay as they are.
    """
    orders = cur_orders.filter(kept_status() & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    brands = broadcast_if_small(stores.distinct().select("store_id", "brand_id"))
    daily = orders.select("order_date", "store_id", "customer_id").join(brands, "store_id").groupBy("brand_id", "order_date").agg(
        F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("buyers"))
    write_version(daily.withColumn(BUCKET_COL, F.unix_date("order_date")).repartition(BUCKET_COL), path, BUCKET_COL)


def daily_buyers(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored sketch of each brand and day."""
    stored = read_current(spark, path)
    if stored is None:
        return spark.createDataFrame([], "brand_id long, order_date date, buyers binary")
    return stored.select("brand_id", "order_date", "buyers")


def distinct_buyers(daily: DataFrame, *periods: Column) -> DataFrame:
    """Estimated distinct buyers per brand in each period that has orders.

    Each of ``periods`` is a struct of period_start and period_end made from order_date, or of
    two fixed days; days outside of it are left out.
    """
    placed = daily.select("brand_id", "order_date", "buyers", F.explode(F.array(*periods)).alias("period")).filter(
        "order_date BETWEEN period.period_start AND period.period_end")
    return placed.groupBy("brand_id", "period").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias(
        "customers_estimate")).select("brand_id", "period.*", "customers_estimate")


def calendar_period(unit: str) -> Column:
    """The calendar month, quarter or year around order_date."""
    start = F.trunc("order_date", unit)
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    return F.struct(start.alias("period_start"), F.date_sub(F.add_months(start, months), 1).alias("period_end"))
