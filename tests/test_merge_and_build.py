"""Upserts, loading, views, the checked build, month partitions and incremental sales."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from merchlake import jobs
from merchlake.operators.merge import read_current, upsert_latest
from merchlake.plans import build
from merchlake.sources.raw import InputValidationError

T = dt.datetime(2024, 1, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, loaded_at timestamp")


def test_upsert_is_order_independent_and_idempotent(spark, scratch):
    b1 = [(1, "a", T), (2, "b", T), (3, "c", T)]
    b2 = [(1, "a2", T + dt.timedelta(days=1)), (4, "d", T)]
    b3 = [(2, "old", T - dt.timedelta(days=1))]
    results = []
    for order in ([b1, b2, b3], [b3, b2, b1], [b2, b1, b3, b2]):
        path = os.path.join(scratch, f"t{len(results)}")
        for b in order:
            upsert_latest(spark, _rows(spark, b), path, "k", buckets=4)
        results.append(sorted(tuple(r) for r in read_current(spark, path)
                              .select("k", "v").collect()))
    assert results[0] == results[1] == results[2] == [(1, "a2"), (2, "b"), (3, "c"), (4, "d")]


def test_load_fails_before_writing_when_a_column_is_missing(spark, small_folder, scratch):
    src = os.path.join(scratch, "landed")
    for name in ("brands", "stores", "products", "customers", "order_headers", "order_items",
                 "order_returns", "inventory"):
        df = spark.read.parquet(os.path.join(small_folder, f"{name}.parquet"))
        if name == "inventory":
            df = df.drop("snapshot_date")
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    location = os.path.join(scratch, "warehouse")
    with pytest.raises(InputValidationError, match="inventory.*snapshot_date"):
        build.load_raw_tables(spark, src, "failing_build", location)
    assert not os.path.exists(os.path.join(location, "brands"))


def test_load_and_views_rerun_idempotently(spark, small_folder, scratch):
    location = os.path.join(scratch, "wh")
    first = dict(build.load_raw_tables(spark, small_folder, "rerun_db", location).collect())
    second = dict(build.load_raw_tables(spark, small_folder, "rerun_db", location).collect())
    assert first == second
    assert spark.table("rerun_db.order_items").count() == first["order_items"]
    views = dict(build.publish_staging_views(spark, "rerun_db").collect())
    assert views["stg_order_items"] == first["order_items"]
    staged = jobs.stage_order_items(spark, small_folder)
    assert spark.table("rerun_db.stg_order_items").exceptAll(staged).count() == 0


def test_checked_build_stops_at_first_failing_layer(spark, small_folder, scratch):
    steps = build.checked_build(spark, small_folder, "checked_db",
                                os.path.join(scratch, "cb")).collect()
    assert len(steps) == 146
    raw_checks = [s for s in steps if s["layer"] == "raw" and s["step_type"] == "check"]
    assert len(raw_checks) == 60 and any(s["status"] == "fail" for s in raw_checks)
    later = [s for s in steps if s["layer"] != "raw"]
    assert later and all(s["status"] == "skipped" for s in later)


def test_checked_build_runs_every_layer_when_asked(spark, small_folder, scratch):
    steps = build.checked_build(spark, small_folder, "checked_all_db",
                                os.path.join(scratch, "cb2"), stop_on_failure=False).collect()
    assert len(steps) == 146
    assert not [s for s in steps if s["status"] == "skipped"]
    tables = {s["object_name"]: s["row_count"] for s in steps if s["step_type"] == "table"}
    assert tables["fct_daily_sales"] == jobs.daily_sales(spark, small_folder).count()


def test_month_partitions_replace_only_touched_months(spark, small_folder, scratch):
    path = os.path.join(scratch, "by_month")
    daily = jobs.daily_sales(spark, small_folder)
    full = build.publish_daily_sales_partitions(daily, path)
    n_full = full.count()
    one_month = daily.filter(F.date_format("order_date", "yyyy-MM") == "2023-01")
    changed = one_month.withColumn("order_count", F.lit(0).cast("bigint"))
    after = build.publish_daily_sales_partitions(changed, path)
    after_rows = Counter(map(tuple, after.collect()))
    assert after.count() == n_full
    assert after.filter("order_month = '2023-01' AND order_count <> 0").count() == 0
    assert after.filter("order_month <> '2023-01' AND order_count = 0").count() == 0
    again = build.publish_daily_sales_partitions(changed, path)
    assert Counter(map(tuple, again.collect())) == after_rows


def test_incremental_daily_sales_equals_rebuild_and_resumes(spark, small_folder, scratch):
    orders = jobs.stage_orders(spark, small_folder)
    items = jobs.stage_order_items(spark, small_folder)
    stores = jobs.stage_stores(spark, small_folder)
    brands = jobs.stage_brands(spark, small_folder)
    ends = build.monthly_batch_ends(orders, items, months=4)
    state = os.path.join(scratch, "inc")
    # Stop after two batches, then resume from the recorded progress.
    build.incremental_daily_sales(spark, orders, items, stores, brands, state, ends[:2])
    out = build.incremental_daily_sales(spark, orders, items, stores, brands, state, ends)
    rebuilt = jobs.current_daily_sales_of(spark, small_folder)
    assert out.select(*rebuilt.columns).exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(out.select(*rebuilt.columns)).count() == 0
    one_batch = build.incremental_daily_sales(spark, orders, items, stores, brands,
                                              os.path.join(scratch, "inc1"), ends[-1:])
    assert one_batch.exceptAll(out).count() == 0


def test_tier_history_with_late_deliveries_equals_full_rebuild(spark, scratch):
    from merchlake.plans.current import customer_tier_history
    day = dt.timedelta(days=1)
    # Made-up deliveries of two customers; the silver delivery of customer 1 at
    # T+1 arrives in the last batch although it is older than the others.
    rows = [(1, "gold", T), (1, "gold", T + 2 * day), (1, "silver", T + 3 * day),
            (2, None, T), (2, "none", T + day), (2, "none", T + day),
            (1, "silver", T + day)]
    df = spark.createDataFrame(rows, "customer_id long, loyalty_tier string, loaded_at timestamp")
    arrival = F.when(F.col("loyalty_tier") == "silver", F.lit(T + 10 * day)) \
        .otherwise(F.col("loaded_at"))
    # Batches follow arrival time; history follows delivery time.
    staged = df.withColumn("_arrival", arrival)
    path = os.path.join(scratch, "tiers")
    batches = [T + day, T + 5 * day, T + 20 * day]
    lower = None
    for end in batches:
        part = staged.filter((F.col("_arrival") <= F.lit(end))
                             & (F.lit(lower).isNull() | (F.col("_arrival") > F.lit(lower))))
        build.maintain_tier_history(spark, part.drop("_arrival"), path, [T + 100 * day],
                                    buckets=4)
        lower = end
    stored = read_current(spark, os.path.join(path, "history"))
    expected = customer_tier_history(df)
    got = Counter(tuple(r) for r in stored.select(*expected.columns).collect())
    assert got == Counter(tuple(r) for r in expected.collect())
    assert sorted((r for r in got if r[0] == 1), key=lambda r: r[2]) == [
        (1, "gold", T, T + day, False), (1, "silver", T + day, T + 2 * day, False),
        (1, "gold", T + 2 * day, T + 3 * day, False), (1, "silver", T + 3 * day, None, True)]


@pytest.mark.parametrize("stop_at", (2, 5, 6, 7))
def test_incremental_sales_survive_a_stop_at_any_write(spark, scratch, monkeypatch, stop_at):
    """Made-up orders; the first moves to another day in the second batch."""
    day = dt.timedelta(days=1)
    orders = spark.createDataFrame(
        [(1, 10, 1, "store", T.date(), "completed", T), (2, 10, 1, "store", T.date(), "completed", T),
         (1, 10, 1, "store", (T + day).date(), "completed", T + 5 * day)],
        "order_id long, customer_id long, store_id long, channel string, order_date date, order_status string, "
        "loaded_at timestamp")
    items = spark.createDataFrame(
        [(i * 100, i, 7, 2, 5.0, 0.0, 10.0, 10.0, T) for i in (1, 2)],
        "order_item_id long, order_id long, product_id long, quantity long, unit_price double, discount_amount double, "
        "gross_amount double, net_amount double, loaded_at timestamp")
    for name in ("unit_price", "discount_amount", "gross_amount", "net_amount"):
        items = items.withColumn(name, F.col(name).cast("decimal(12,2)"))
    stores = spark.createDataFrame([(1, "s", 3, "physical")], "store_id long, store_name string, brand_id long, store_type string")
    brands = spark.createDataFrame([(3, "ABC", "b")], "brand_id long, brand_code string, brand_name string")
    ends = [T + day, T + 6 * day]
    from merchlake.operators import merge
    real, calls = merge.write_version, []

    def stops(*arguments):
        calls.append(arguments)
        if len(calls) == stop_at:
            raise RuntimeError("stopped for the test")
        return real(*arguments)

    state = os.path.join(scratch, "state")
    for module in (merge, build):
        monkeypatch.setattr(module, "write_version", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        build.incremental_daily_sales(spark, orders, items, stores, brands, state, ends)
    out = build.incremental_daily_sales(spark, orders, items, stores, brands, state, ends)
    assert {(row["order_date"], row["order_count"]) for row in out.collect()} == {
        (T.date(), 1), ((T + day).date(), 1)}


def test_an_incomplete_version_is_never_read(spark, scratch):
    from merchlake.operators.merge import complete_versions, read_version, write_version
    path = os.path.join(scratch, "table")
    write_version(spark.range(3), path)
    broken = write_version(spark.range(9), path)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert read_version(spark, path).count() == 3
    write_version(spark.range(5), path)
    assert read_version(spark, path).count() == 5 and len(complete_versions(spark, path)) == 2


@pytest.mark.parametrize("job", [jobs.current_customers, jobs.customer_tier_history, jobs.incremental_daily_sales,
                                 jobs.daily_sales, jobs.stream_daily_sales], ids=lambda job: job.__name__)
def test_a_second_run_keeps_the_stored_state(spark, odd_folder, job):
    first = Counter(map(tuple, job(spark, odd_folder).collect()))
    assert first and Counter(map(tuple, job(spark, odd_folder).collect())) == first


def test_columns_narrower_than_declared_are_rejected(spark, small_folder):
    from merchlake.sources.raw import conform
    brands = spark.read.parquet(os.path.join(small_folder, "brands.parquet"))
    with pytest.raises(InputValidationError, match="brand_id has type int"):
        conform(brands.withColumn("brand_id", F.col("brand_id").cast("int")), "brands")
