"""Sketch, sample and itemset reports against exact or brute-force answers."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from merchlake import jobs
from merchlake.plans import approx, baskets
from merchlake.plans.marts import kept_status


def test_distinct_customer_estimates_within_bounds(spark, odd_folder):
    est = jobs.approx_distinct_customers_daily(spark, odd_folder)
    orders = jobs.current_orders_of(spark, odd_folder).filter(
        kept_status() & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    stores = jobs.stage_stores(spark, odd_folder).distinct().select("store_id", "brand_id")
    exact = (orders.join(stores, "store_id").groupBy("order_date", "brand_id")
             .agg(F.countDistinct("customer_id").alias("exact")))
    # NULL brand is a group of its own, so match keys NULL-safely.
    cond = (exact["order_date"].eqNullSafe(est["order_date"])
            & exact["brand_id"].eqNullSafe(est["brand_id"]))
    j = exact.join(est, cond, "full").select("exact", "customers_estimate").collect()
    assert j
    for r in j:
        assert r["exact"] is not None and r["customers_estimate"] is not None
        bound = 1 if r["exact"] < 20 else 0.05 * r["exact"]
        assert abs(r["customers_estimate"] - r["exact"]) <= bound


def test_order_value_quantiles_rank_within_one_percent(spark, small_folder):
    got = {r["store_id"]: r for r in jobs.approx_order_value_quantiles(spark, small_folder)
           .collect()}
    values = (jobs.current_items_of(spark, small_folder).groupBy("order_id")
              .agg(F.sum("net_amount").alias("v")).filter("v IS NOT NULL"))
    orders = (jobs.current_orders_of(spark, small_folder)
              .filter(kept_status() & F.col("store_id").isNotNull())
              .join(values, "order_id").select("store_id", F.col("v").cast("double")))
    per_store: dict[int, list[float]] = {}
    for r in orders.collect():
        per_store.setdefault(r["store_id"], []).append(r["v"])
    assert set(per_store) == set(got)
    for store, vals in per_store.items():
        vals.sort()
        n = len(vals)
        assert got[store]["order_count"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50_value"), (0.9, "p90_value")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[store][col]]
            assert any(abs(rk - target) <= slack for rk in ranks), (store, q)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, small_folder):
    sample = jobs.stratified_order_sample(spark, small_folder)
    again = jobs.stratified_order_sample(spark, small_folder)
    assert sorted(r[0] for r in sample.select("order_id").collect()) == \
        sorted(r[0] for r in again.select("order_id").collect())
    kept = jobs.current_orders_of(spark, small_folder).filter(kept_status())
    assert sample.columns == kept.columns
    assert sample.exceptAll(kept).count() == 0
    n = kept.count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    sizes = Counter(r["store_id"] for r in kept.select("store_id").collect())
    got = Counter(r["store_id"] for r in sample.select("store_id").collect())
    for store, m in sizes.items():
        assert abs(got.get(store, 0) - 0.01 * m) <= 3 * math.sqrt(m * 0.01 * 0.99) + 1


def test_frequent_itemsets_match_brute_force(spark, small_folder):
    lines = jobs.kept_lines_of(spark, small_folder)
    got = {tuple(r["items"]): (r["itemset_size"], r["basket_count"])
           for r in baskets.frequent_itemsets(lines).collect()}
    bks = [tuple(r["items"]) for r in baskets.baskets(lines).collect()]
    n = len(bks)
    min_count = math.ceil(0.001 * n)
    counts = Counter()
    for b in bks:
        for size in range(1, len(b) + 1):
            for combo in itertools.combinations(b, size):
                counts[combo] += 1
    expected = {k: (len(k), v) for k, v in counts.items() if v >= min_count}
    assert got == expected


def test_heavy_hitters_hold_the_threshold(spark, small_folder):
    hh = approx.heavy_hitter_products(jobs.kept_lines_of(spark, small_folder)).collect()
    assert hh and all(r["estimated_share"] >= 0.01 for r in hh)
