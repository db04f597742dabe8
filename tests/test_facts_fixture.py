"""Golden values of the four facts on the hand-made edge fixture, and mutations."""

from __future__ import annotations

from decimal import Decimal as D

from merchlake.plans import audits, checks, marts
from merchlake.plans.staging import stage_all

from edge_fixture import ROWS, T0, raw_tables


def _facts(spark, overrides=None):
    st = stage_all(raw_tables(spark, overrides))
    return st, {
        "daily": marts.daily_sales(st["order_items"], st["order_headers"], st["stores"],
                                   st["brands"]),
        "stores": marts.store_performance(st["order_items"], st["order_headers"], st["stores"],
                                          st["brands"]),
        "inventory": marts.inventory_availability(st["inventory"], st["stores"],
                                                  st["products"], st["brands"]),
        "returns": marts.product_return_rates(st["order_items"], st["order_headers"],
                                              st["order_returns"], st["products"],
                                              st["brands"]),
    }


def test_daily_sales_values(spark):
    _, f = _facts(spark)
    got = {r["daily_sales_key"]: (r["order_count"], r["unit_count"], r["gross_sales"],
                                  r["total_discount"], r["net_sales"])
           for r in f["daily"].collect()}
    assert got == {
        "2025-03-01|1|store": (2, 4, D("50.05"), D("2.00"), D("48.05")),
        "2025-03-01|1|mobile": (1, 1, D("20.05"), D("20.05"), D("0.00")),
        "2025-03-02|2|store": (1, 3, D("150.00"), D("15.00"), D("135.00")),
    }
    assert dict(f["daily"].dtypes)["net_sales"] == "decimal(28,2)"


def test_store_performance_values_and_half_up_tie(spark):
    _, f = _facts(spark)
    got = {r["store_id"]: (r["order_count"], r["unit_count"], r["gross_sales"], r["net_sales"],
                           r["avg_order_value"]) for r in f["stores"].collect()}
    assert got == {
        10: (2, 4, D("50.05"), D("48.05"), D("24.03")),
        11: (1, 1, D("20.05"), D("0.00"), D("0.00")),
        20: (1, 3, D("150.00"), D("135.00"), D("135.00")),
    }


def test_inventory_availability_values(spark):
    _, f = _facts(spark)
    got = {r["inventory_id"]: (r["brand_id"], r["quantity_available"], r["is_available"])
           for r in f["inventory"].collect()}
    assert got == {1: (1, 3, True), 2: (1, 0, False), 3: (1, 7, True), 4: (1, 8, True)}


def test_return_rate_values(spark):
    _, f = _facts(spark)
    got = {r["product_id"]: (r["units_sold"], r["units_returned"], r["net_sales"],
                             r["return_amount"], r["return_rate"])
           for r in f["returns"].collect()}
    assert got == {
        100: (3, 1, D("28.00"), D("8.00"), D("0.3333")),
        101: (2, 0, D("20.05"), D("0.00"), D("0.0000")),
        200: (3, 2, D("135.00"), D("90.00"), D("0.6667")),
        201: (0, 1, D("0.00"), D("5.00"), None),
        202: (0, 0, D("0.00"), D("0.00"), None),
    }


def test_clean_fixture_passes_every_declared_check(spark):
    raw = raw_tables(spark)
    st, f = _facts(spark)
    from merchlake.plans.staging import STAGED_NAMES
    models = dict(raw)
    models.update({STAGED_NAMES[n]: df for n, df in st.items()})
    models.update({"fct_daily_sales": f["daily"], "fct_store_performance": f["stores"],
                   "fct_inventory_availability": f["inventory"], "fct_return_rates": f["returns"]})
    report = checks.check_report(models).collect()
    assert len(report) == 126
    assert [r for r in report if r["status"] != "pass"] == []




def test_null_status_leaves_sales_and_fails_checks(spark):
    orders = [(1, 1, 10, "store", "2025-03-01", None, T0)] + ROWS["order_headers"][1:]
    raw = raw_tables(spark, {"order_headers": orders})
    nn = {(r["table_name"], r["column_name"]): r["failures"]
          for r in checks.not_null_violations(raw).collect()}
    assert nn[("order_headers", "order_status")] == 1
    assert checks.accepted_values_report(raw).count() == 0
    dom = audits.audit_domains(raw).filter("rule = 'order_status'").count()
    assert dom == 1
    _, f = _facts(spark, {"order_headers": orders})
    keys = {r["daily_sales_key"]: r["order_count"] for r in f["daily"].collect()}
    assert keys["2025-03-01|1|store"] == 1


def test_null_channel_gives_null_key(spark):
    orders = list(ROWS["order_headers"])
    orders[2] = (3, 1, 11, None, "2025-03-01", "completed", T0)
    _, f = _facts(spark, {"order_headers": orders})
    rows = f["daily"].filter("channel IS NULL").collect()
    assert len(rows) == 1 and rows[0]["daily_sales_key"] is None


def test_repeated_store_doubles_sums_not_orders(spark):
    stores = ROWS["stores"] + [ROWS["stores"][0]]
    raw = raw_tables(spark, {"stores": stores})
    dup = checks.duplicate_key_report(raw).filter("table_name = 'stores'").collect()
    assert [(r["key_value"], r["occurrences"]) for r in dup] == [("10", 2)]
    _, f = _facts(spark, {"stores": stores})
    row = f["stores"].filter("store_id = 10").first()
    assert (row["order_count"], row["unit_count"], row["net_sales"]) == (2, 8, D("96.10"))


def test_unknown_store_leaves_store_facts_but_counts_in_return_rates(spark):
    orders = list(ROWS["order_headers"])
    orders[3] = (4, 2, 99, "store", "2025-03-02", "completed", T0)
    raw = raw_tables(spark, {"order_headers": orders})
    orphans = checks.orphan_key_report(raw).filter("column_name = 'store_id'").collect()
    assert [(r["row_key"], r["key_value"]) for r in orphans] == [(4, 99)]
    assert audits.audit_brand_consistency(raw["order_items"], raw["order_headers"],
                                          raw["stores"], raw["products"]).count() >= 1
    _, f = _facts(spark, {"order_headers": orders})
    assert f["daily"].filter("brand_id = 2").count() == 0
    assert f["returns"].filter("product_id = 200").first()["units_sold"] == 3


def test_null_customer_fails_not_null_and_strict_audit_only(spark):
    orders = list(ROWS["order_headers"])
    orders[3] = (4, None, 20, "store", "2025-03-02", "completed", T0)
    raw = raw_tables(spark, {"order_headers": orders})
    assert checks.orphan_key_report(raw).count() == 0
    fk = audits.audit_foreign_keys(raw).filter("rule = 'order_headers.customer_id'").collect()
    assert [r["row_key"] for r in fk] == [4]


def test_malformed_money_is_null_and_listed(spark):
    # Made-up malformed values, as a source feed might deliver them.
    items = list(ROWS["order_items"])
    items[0] = (1, 1, 100, 2, "10,00", "0.00", T0)
    items[1] = (2, 1, 101, 1, " 20.05 ", "", T0)
    raw = raw_tables(spark, {"order_items": items})
    st = stage_all(raw)
    got = {r["order_item_id"]: (r["unit_price"], r["discount_amount"], r["net_amount"])
           for r in st["order_items"].filter("order_item_id <= 2").collect()}
    assert got == {1: (None, D("0.00"), None), 2: (D("20.05"), None, None)}
    bad = audits.cast_audit(raw).filter("table_name = 'order_items'").collect()
    assert [(r["row_key"], r["column_name"], r["raw_value"]) for r in bad] == \
        [(1, "unit_price", "10,00")]
