"""Physical plans of the main jobs: no Python in the hot path, no cartesian products,
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from merchlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MAIN = [jobs.daily_sales_of, jobs.store_performance_of, jobs.inventory_availability_of,
        jobs.product_return_rates_of, jobs.customer_order_summary, jobs.cast_audit,
        jobs.audit_brand_consistency, jobs.markdown_report, jobs.top_products_by_brand,
        jobs.monthly_sales_rollup, jobs.not_null_violations]


@pytest.mark.parametrize("job", MAIN, ids=[j.__name__ for j in MAIN])
def test_no_python_and_no_cartesian(spark, small_folder, job):
    plan = _plan(job(spark, small_folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_status_filter_and_pruning_reach_the_scan(spark, small_folder):
    df = jobs.daily_sales_of(spark, small_folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,cancelled))" in text
    # Lines are read without their load time, which daily sales never uses.
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint" not in text
    assert "ReadSchema: struct<order_id:bigint,quantity:bigint,unit_price:string," \
           "discount_amount:string>" in text


def test_dimensions_are_broadcast_after_a_size_check(spark, small_folder):
    text = _plan(jobs.daily_sales_of(spark, small_folder))
    assert "BroadcastHashJoin" in text


def test_current_versions_leave_the_join_strategy_to_spark(spark, small_folder):
    plan = jobs.current_orders_of(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "shuffle_hash" not in plan and "Join Inner" in plan


def test_repeated_parent_rows_are_not_broadcast(spark):
    """Few distinct customers, delivered very often: not a small table."""
    from merchlake.operators.joins import parent_rows
    many = spark.range(300_000).selectExpr("id % 10 AS product_id", "id % 10 AS customer_id")
    rows = parent_rows({"products": many, "customers": many}, [("products", "product_id"), ("customers", "customer_id")])
    for frame in rows.values():
        assert "broadcast" not in frame._jdf.queryExecution().analyzed().toString().lower()
