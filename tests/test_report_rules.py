"""Rules of single reports on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from merchlake.plans import baskets, checks, timeseries

START = dt.date(2024, 1, 1)


def daily(spark, amounts):
    rows = [(1, START + dt.timedelta(days=i), amount) for i, amount in enumerate(amounts)]
    return spark.createDataFrame(rows, "store_id long, order_date date, net_amount string").selectExpr(
        "store_id", "order_date", "cast(net_amount AS decimal(12,2)) AS net_amount")


def test_a_constant_baseline_is_no_anomaly(spark):
    assert timeseries.store_sales_anomalies(daily(spark, ["5.05"] * 28 + ["9.00"])).count() == 0
    spread = ["5.05", "5.06"] * 14
    found = timeseries.store_sales_anomalies(daily(spark, spread + ["9.00"])).collect()
    assert len(found) == 1 and abs(found[0]["baseline_sd"] - 0.005) < 1e-12


def test_pairs_of_equal_large_baskets(spark):
    lines = spark.range(5).selectExpr("id AS order_id", "explode(sequence(1L, 20L)) AS product_id")
    pairs = baskets.product_pair_affinity(lines).collect()
    assert len(pairs) == 190 and all(row["pair_orders"] == 5 and row["lift"] == 1 for row in pairs)
    huge = spark.range(5).selectExpr("id AS order_id", "explode(sequence(1L, 150L)) AS product_id")
    assert baskets.product_pair_affinity(huge).count() == 150 * 149 // 2


def test_unknown_kinds_of_check_are_rejected(spark):
    check = checks.DECLARED_CHECKS[0]
    misspelt = type(check)(**{**check.__dict__, "kind": "not_nul"}) if hasattr(check, "__dict__") \
        else check._replace(kind="not_nul")
    with pytest.raises(ValueError, match="not_nul"):
        checks.check_report({check.table: spark.range(1)}, (misspelt,))
