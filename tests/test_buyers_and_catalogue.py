"""Stored buyer sketches against exact counts, and near names against all pairs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from merchlake import jobs
from merchlake.plans import buyers, catalogue

ORDERS = "order_id long, customer_id long, store_id long, order_date date, order_status string"


def test_periods_are_close_to_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    orders = jobs.current_orders_of(spark, folder).filter("order_status <> 'cancelled'").join(
        jobs.staged(spark, folder, "stores").distinct().select("store_id", "brand_id"), "store_id")
    periods = F.explode(F.array(*map(buyers.calendar_period, ("month", "quarter", "year")))).alias("period")
    exact = {tuple(row)[:3]: row["n"] for row in orders.filter("order_date IS NOT NULL AND customer_id IS NOT NULL").select(
        "brand_id", "customer_id", periods).groupBy("brand_id", "period.period_start", "period.period_end").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    found = {tuple(row)[:3]: row["customers_estimate"] for row in jobs.distinct_buyers_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= 0.05 * n for key, n in exact.items())


def test_a_day_is_replaced_alone_and_any_range_answered(spark, scratch):
    day = [dt.date(2024, 1, 30) + dt.timedelta(days=i) for i in range(4)]
    stores = spark.createDataFrame([(1, 7), (1, 7), (2, None)], "store_id long, brand_id long")

    def orders(*rows: tuple):
        return spark.createDataFrame([(i, customer, store, date, "completed") for i, (customer, store, date) in enumerate(rows)], ORDERS)
    path, span = f"{scratch}/buyers", F.struct(F.lit(day[1]).alias("period_start"), F.lit(day[2]).alias("period_end"))
    assert buyers.distinct_buyers(buyers.daily_buyers(spark, path), span).count() == 0
    buyers.store_daily_buyers(orders((1, 1, day[0]), (2, 1, day[1]), (3, 1, day[2]), (3, 1, day[1]), (9, 2, day[1]), (5, 1, day[3])), stores, path)
    assert {(row[0], row[3]) for row in buyers.distinct_buyers(buyers.daily_buyers(spark, path), span).collect()} == {(7, 2), (None, 1)}
    buyers.store_daily_buyers(orders((4, 1, day[2]), (6, 1, day[2])), stores, path)
    assert {(row[0], row[3]) for row in buyers.distinct_buyers(buyers.daily_buyers(spark, path), span).collect()} == {(7, 4), (None, 1)}


def plain_pairs(names: list[str]) -> dict[tuple[str, str], tuple[float, int]]:
    count: dict[str, int] = {}
    for name in names:
        name = " ".join(name.lower().split())
        count[name] = count.get(name, 0) + 1
    parts = {name: {name[i:i + 3] for i in range(max(1, len(name) - 2))} for name in count}
    out = {(name, name): (1.0, n) for name, n in count.items() if n > 1}
    ordered = sorted(count)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            shared = len(parts[a] & parts[b])
            if shared >= 0.7 * (len(parts[a]) + len(parts[b]) - shared):
                out[a, b] = (shared / (len(parts[a]) + len(parts[b]) - shared), count[a] + count[b])
    return out


def test_near_names_equal_those_of_all_pairs(spark, data_root):
    rng = random.Random(1)
    names = [row["product_name"] for row in jobs.staged(spark, f"{data_root}/sf0.01", "products").collect()]
    for name in names[:60]:
        place = rng.randrange(len(name))
        names.append(name[:place] + rng.choice("xyzé ") + name[place + 1:])
    names += ["a", "A ", "ab", "", " ", "abc", "Tee  Shirt", "tee shirt", "x" * 5000, "x" * 4000 + "y"]
    rows = catalogue.catalogue_near_duplicates(spark.createDataFrame([(name,) for name in names], "product_name string")).collect()
    found = {(row["name_a"], row["name_b"]): (row["similarity"], row["product_count"]) for row in rows}
    expected = plain_pairs(names)
    assert len(found) == len(rows) and found.items() <= expected.items()
    assert len(found) >= 0.9 * len(expected) and {pair for pair in expected if pair[0] == pair[1]} <= found.keys()


def test_names_are_hashed_once_and_compared_in_many_tasks(spark, monkeypatch):
    products = spark.createDataFrame([(f"Linen Shirt {i % 40}",) for i in range(60)], "product_name string")
    whole = sorted(map(tuple, catalogue.catalogue_near_duplicates(products).collect()))
    assert len(whole) > 20 and len({row[:2] for row in whole}) == len(whole)
    monkeypatch.setattr(catalogue, "TASK_NAMES", 4)
    cut = catalogue.catalogue_near_duplicates(products)
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "xxhash64" in line]
    assert "RepartitionByExpression" in plan and sorted(map(tuple, cut.collect())) == whole
