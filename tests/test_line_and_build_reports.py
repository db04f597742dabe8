"""Line facts, transfers, profiles, users' checks, build comparison, masking and customer value."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from merchlake import jobs
from merchlake.plans import build_comparison, custom_checks, line_facts, masking, profiling, transfers


def test_line_facts_keep_every_current_line(spark, odd_folder):
    facts = jobs.sales_line_facts(spark, odd_folder)
    lines = jobs.current_items_of(spark, odd_folder)
    shared = ["order_item_id", "order_id", "product_id", "quantity", "net_amount"]
    assert facts.count() == lines.count()
    assert facts.select(shared).exceptAll(lines.select(shared)).isEmpty()
    returns = jobs.stage_returns(spark, odd_folder).join(lines.select("order_item_id"), "order_item_id", "left_semi")
    assert (facts.agg(F.sum("refund_total")).first()[0] == returns.agg(F.sum("return_amount")).first()[0])
    assert facts.filter("is_sale IS NULL OR refund_total IS NULL").isEmpty()


def test_tier_is_the_one_known_when_ordering(spark):
    orders = spark.sql("""SELECT * FROM VALUES (1L, 7L, DATE'2024-01-05'), (2L, 7L, DATE'2024-01-01'),
        (3L, 7L, DATE'2024-03-01'), (4L, NULL, DATE'2024-03-01'), (5L, 7L, NULL) AS t(order_id, customer_id, order_date)""")
    known = spark.sql("""SELECT * FROM VALUES (7L, 'none', TIMESTAMP'2024-01-02 10:00:00'),
        (7L, 'gold', TIMESTAMP'2024-01-05 23:00:00'), (7L, 'gold', TIMESTAMP'2024-01-05 23:00:00'),
        (7L, CAST(NULL AS STRING), TIMESTAMP'2024-02-01 00:00:00') AS t(customer_id, loyalty_tier, loaded_at)""")
    assert {tuple(row) for row in line_facts.tiers_when_ordering(orders, known).collect()} == {(1, "gold"), (3, None)}


def test_transfers_level_surplus_and_shortage(spark):
    stock = [(s, p, q) for p in (1, 2) for s, q in ((1, 9), (2, 0), (3, 5), (4, 1), (5, None), (6, -2), (7, 30), (9, 8))]
    positions = spark.createDataFrame(stock, "store_id long, product_id long, quantity_available long")
    stores = spark.createDataFrame([(s, 1 if s < 7 else 2) for s in range(1, 8)] * 2 + [(8, None)],
                                   "store_id long, brand_id long")
    sold = {(1, 1): 2, (2, 1): 4, (3, 1): 5, (4, 1): 9, (2, 2): 3, (7, 1): 50}
    targets = spark.createDataFrame([(*k, v) for k, v in sold.items()], "store_id long, product_id long, _sold long")
    moves = transfers.stock_transfer_plan(positions, stores, targets).collect()
    spare = {(p, s): q - sold.get((s, p), 0) for s, p, q in stock if q is not None and s < 7}
    out, into = Counter(), Counter()
    for move in moves:
        assert move.units > 0 and move.brand_id == 1
        out[move.product_id, move.from_store_id] += move.units
        into[move.product_id, move.to_store_id] += move.units
    assert all(units <= spare[key] for key, units in out.items())
    assert all(units <= -spare[key] for key, units in into.items())
    total = defaultdict(lambda: [0, 0])
    for (product, _), units in spare.items():
        total[product][units < 0] += abs(units)
    for product, both in total.items():
        assert sum(m.units for m in moves if m.product_id == product) == min(both)


def test_profiles_equal_sql(spark, odd_folder):
    table = jobs.raw_tables(spark, odd_folder, ["customers"])["customers"]
    for row in profiling.profile_table("customers", table).collect():
        c, file = row.column_name, f"'{odd_folder}/customers.parquet'"
        counts = duckdb.sql(f"""SELECT count(*), count(*) - count({c}), count(*) FILTER (trim(CAST({c} AS VARCHAR)) = ''),
            count(DISTINCT {c}), CAST(min({c}) AS VARCHAR), CAST(max({c}) AS VARCHAR) FROM {file}""").fetchall()[0]
        top = duckdb.sql(f"""SELECT CAST({c} AS VARCHAR), count(*) n FROM {file} WHERE {c} IS NOT NULL
            GROUP BY {c} ORDER BY n DESC, {c} LIMIT 1""").fetchall()[0]
        assert tuple(row)[2:] == (*counts, *top), c


def test_profile_of_empty_and_null_columns(spark):
    schema = "a long, b string, c timestamp"
    empty = profiling.profile_table("t", spark.createDataFrame([], schema)).collect()
    assert {tuple(row)[1:] for row in empty} == {(c, 0, 0, 0, 0, None, None, None, 0) for c in "abc"}
    nulls = profiling.profile_table("t", spark.createDataFrame([(None, None, None)] * 2, schema)).collect()
    assert {tuple(row)[1:] for row in nulls} == {(c, 2, 2, 0, 0, None, None, None, 0) for c in "abc"}


def test_users_add_rules_and_mistakes_are_refused(spark, scratch):
    check = custom_checks.Check
    tables = {"t": spark.createDataFrame([(1, -1), (2, None), (3, 5), (3, 5)], "id long, x long")}
    report = custom_checks.run_checks(
        spark, tables, scratch, (check("low", "t", "non_negative", "x"), check("odd", "t", "is_odd", "id")),
        {"is_odd": lambda tables, c: tables[c.table].filter(F.col(c.column) % 2 == 1)})
    assert {(r.check_name, r.failures, r.status) for r in report.collect()} == {("low", 1, "fail"), ("odd", 3, "fail")}
    for wrong in (check("a", "t", "non_negativ", "x"), check("a", "u", "non_negative", "x"), check("a", "t", "non_negative", "y")):
        with pytest.raises(ValueError):
            custom_checks.run_checks(spark, tables, scratch, (wrong,))


def test_matched_rows_tell_every_kind_of_change(spark):
    old = spark.createDataFrame([(1, "a"), (None, "n"), (2, "b"), (3, None), (3, None)], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (None, "n"), (3, "c"), (4, "d")], "k int, v string")
    changes = build_comparison.match_rows(old, new, ("k",)).groupBy("change").count().collect()
    assert {tuple(row) for row in changes} == {("equal", 2), ("removed", 1), ("changed", 1), ("added", 1)}


def test_fraud_signals_follow_their_definition(spark, odd_folder):
    rows = jobs.return_fraud_signals(spark, odd_folder).collect()
    assert rows and len({row.customer_id for row in rows}) == len(rows)
    for row in rows:
        assert row.refunds_exceed_purchases == (row.refund_total > max(row.net_sales, 0))
        assert row.returns_across_stores == (row.store_count >= 4)
        assert row.refunds_exceed_purchases or row.returns_across_stores
