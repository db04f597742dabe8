"""Integrity audits of the landed rows, cast audit and the order-line quarantine.

Audits are stricter than the declared checks: a NULL key, a NULL enum value or
an amount that cannot be computed is a violation. Every audit returns all its
violations as ``(table_name, rule, row_key, detail)`` rows, one per raw row and
failed rule, so exact repeats are reported repeatedly; nothing stops at the
first bad row and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlake.functions.parsing import parse_fails, parse_money
from merchlake.operators.joins import broadcast_if_small, parent_rows
from merchlake.operators.versions import latest_by
from merchlake.plans.staging import with_staged
from merchlake.sources.schemas import (ENUMS, PRIMARY_KEYS, RAW_COLUMNS, RELATIONSHIPS,
                                       TYPED_TEXT_COLUMNS)

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "detail"]


def _violations(df: DataFrame, table: str, rule: Column | str, row_key: Column,
                detail: Column) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), rule_col.alias("rule"),
                     row_key.cast("bigint").alias("row_key"), detail.alias("detail"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _show(c: Column) -> Column:
    """Text rendering of a value for details, with NULL spelled out."""
    return F.coalesce(F.concat(F.lit("'"), c.cast("string"), F.lit("'")), F.lit("NULL"))


def audit_primary_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing and repeated primary keys of all eight landed tables."""
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        df = raw[table].select(pk)
        parts.append(_violations(df.filter(F.col(pk).isNull()), table, "missing_key",
                                 F.lit(None), F.lit(f"{pk} is NULL")))
        dup = (df.filter(F.col(pk).isNotNull()).groupBy(pk)
               .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
        parts.append(_violations(dup, table, "duplicate_key", F.col(pk),
                                 F.format_string(f"{pk} occurs %d times", F.col("n"))))
    return _union(parts)


def audit_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw child rows whose foreign key is NULL or unresolved, for the 12 relationships."""
    parts = []
    key_sets = parent_rows(raw, {(r.parent, r.parent_column) for r in RELATIONSHIPS})
    for rel in RELATIONSHIPS:
        child = raw[rel.child]
        first = child.columns[0]
        keys = key_sets[(rel.parent, rel.parent_column)].withColumnRenamed(rel.parent_column,
                                                                           rel.column)
        bad = child.select(first, rel.column).join(keys, rel.column, "left_anti")
        detail = F.when(F.col(rel.column).isNull(), F.lit(f"{rel.column} is NULL")).otherwise(
            F.format_string(f"{rel.column} %d not found in {rel.parent}.{rel.parent_column}",
                            F.col(rel.column)))
        parts.append(_violations(bad, rel.child, rel.name, F.col(first), detail))
    return _union(parts)


def audit_domains(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose enumerated column is NULL, empty or outside its list."""
    parts = []
    for (table, column), values in ENUMS.items():
        df = raw[table]
        first = df.columns[0]
        c = F.col(column)
        bad = df.filter(c.isNull() | ~c.isin(list(values)))
        parts.append(_violations(bad, table, column, F.col(first),
                                 F.concat(F.lit(f"{column} = "), _show(c))))
    return _union(parts)


def _line_net(items: DataFrame) -> DataFrame:
    return items.withColumn("_price", parse_money("unit_price")) \
        .withColumn("_disc", parse_money("discount_amount")) \
        .withColumn("_net", (F.col("quantity") * F.col("_price") - F.col("_disc"))
                    .cast("decimal(18,2)"))


def audit_order_lines(order_items: DataFrame) -> DataFrame:
    """Lines with quantity below one, or a net amount that is negative or not computable."""
    lines = _line_net(order_items)
    q = F.col("quantity")
    bad_q = lines.filter(q.isNull() | (q < 1))
    bad_net = lines.filter(F.col("_net").isNull() | (F.col("_net") < 0))
    return _union([
        _violations(bad_q, "order_items", "quantity", F.col("order_item_id"),
                    F.concat(F.lit("quantity = "), _show(q))),
        _violations(bad_net, "order_items", "net_amount", F.col("order_item_id"),
                    F.concat(F.lit("net = "), _show(F.col("_net")), F.lit(" from quantity "),
                             _show(q), F.lit(", unit_price "), _show(F.col("unit_price")),
                             F.lit(", discount "), _show(F.col("discount_amount")))),
    ])


def audit_returns(order_returns: DataFrame, order_items: DataFrame) -> DataFrame:
    """Returns with a negative refund, quantity below one, refund above the line net, or no line.

    The line is the current version of the order line; each return is tested alone.
    """
    rets = order_returns.select("return_id", "order_item_id", "quantity_returned",
                                parse_money("return_amount").alias("_refund"))
    lines = latest_by(_line_net(order_items).select("order_item_id", "_net", "loaded_at"),
                      ["order_item_id"]).select("order_item_id", "_net",
                                                F.lit(True).alias("_found"))
    j = rets.join(lines, "order_item_id", "left")
    r, q, net = F.col("_refund"), F.col("quantity_returned"), F.col("_net")
    return _union([
        _violations(j.filter(r.isNull() | (r < 0)), "order_returns", "refund_negative",
                    F.col("return_id"), F.concat(F.lit("refund = "), _show(r))),
        _violations(j.filter(q.isNull() | (q < 1)), "order_returns", "quantity",
                    F.col("return_id"), F.concat(F.lit("quantity_returned = "), _show(q))),
        _violations(j.filter(F.col("_found").isNull()), "order_returns", "line_lookup",
                    F.col("return_id"),
                    F.concat(F.lit("no order line "), _show(F.col("order_item_id")))),
        _violations(j.filter(F.col("_found") & (net.isNull() | F.coalesce(r > net, F.lit(False)))),
                    "order_returns", "refund_above_net", F.col("return_id"),
                    F.concat(F.lit("refund "), _show(r), F.lit(" above line net "), _show(net))),
    ])


def audit_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory rows with missing or negative counts or negative available quantity."""
    oh, rs = F.col("quantity_on_hand"), F.col("quantity_reserved")
    av = oh - rs
    key = F.col("inventory_id")
    return _union([
        _violations(inventory.filter(oh.isNull() | (oh < 0)), "inventory", "on_hand", key,
                    F.concat(F.lit("quantity_on_hand = "), _show(oh))),
        _violations(inventory.filter(rs.isNull() | (rs < 0)), "inventory", "reserved", key,
                    F.concat(F.lit("quantity_reserved = "), _show(rs))),
        _violations(inventory.filter(av.isNull() | (av < 0)), "inventory", "available", key,
                    F.concat(F.lit("available = "), _show(av))),
    ])


def audit_brand_consistency(order_items: DataFrame, order_headers: DataFrame,
                            stores: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product brand differs from the selling store's brand, or whose lookups fail.

    Orders are reduced to one store per order and stores to one brand per store
    before joining, so repeated order or store rows never multiply lines.
    """
    order_store = (order_headers.groupBy("order_id")
                   .agg(F.max_by("store_id", "loaded_at").alias("store_id"))
                   .withColumn("_order_found", F.lit(True)))
    store_brand = broadcast_if_small(
        stores.groupBy("store_id").agg(F.max("brand_id").alias("store_brand_id"))
        .withColumn("_store_found", F.lit(True)))
    product_brand = broadcast_if_small(
        products.groupBy("product_id").agg(F.max("brand_id").alias("product_brand_id"))
        .withColumn("_product_found", F.lit(True)))
    j = (order_items.select("order_item_id", "order_id", "product_id")
         .join(order_store, "order_id", "left")
         .join(store_brand, "store_id", "left")
         .join(product_brand, "product_id", "left"))
    sb, pb = F.col("store_brand_id"), F.col("product_brand_id")
    bad = j.filter(F.col("_order_found").isNull() | F.col("_store_found").isNull()
                   | F.col("_product_found").isNull() | sb.isNull() | pb.isNull() | (sb != pb))
    detail = (F.when(F.col("_order_found").isNull(), F.lit("order not found"))
              .when(F.col("_store_found").isNull(), F.lit("store not found"))
              .when(F.col("_product_found").isNull(), F.lit("product not found"))
              .otherwise(F.concat(F.lit("store brand "), _show(sb), F.lit(", product brand "),
                                  _show(pb))))
    return _violations(bad, "order_items", "brand_mismatch", F.col("order_item_id"), detail)


def cast_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw value that staging cannot convert, one row per value and raw row.

    Each table is scanned once: its failing columns are gathered into an array
    that is exploded, so a row with two bad values yields two output rows.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, target in TYPED_TEXT_COLUMNS:
        by_table.setdefault(table, []).append((column, target))
    parts = []
    for table, cols in by_table.items():
        df = raw[table]
        first = RAW_COLUMNS[table][0][0]
        cells = F.array(*[
            F.when(parse_fails(c, t), F.struct(F.lit(c).alias("column_name"),
                                               F.col(c).alias("raw_value"),
                                               F.lit(t).alias("target_type")))
            for c, t in cols])
        failing = F.filter(cells, lambda x: x.isNotNull())
        # Only rows with at least one failing value reach the explode.
        cond = parse_fails(*cols[0])
        for c, t in cols[1:]:
            cond = cond | parse_fails(c, t)
        exploded = df.filter(cond).select(F.col(first).alias("row_key"),
                                          F.explode(failing).alias("_f"))
        parts.append(exploded.select(F.lit(table).alias("table_name"),
                                     F.col("row_key").cast("bigint"),
                                     "_f.column_name", "_f.raw_value", "_f.target_type"))
    return _union(parts)


QUARANTINE_REASONS = ("bad_unit_price", "bad_discount", "missing_product", "unknown_product",
                      "unknown_order", "bad_quantity", "missing_net", "negative_net")


def quarantine_order_lines(order_items: DataFrame, order_headers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Every raw order line with the sorted list of its rejection reasons.

    Lookups are flag columns from left joins against distinct keys; the raw
    line columns are kept so the caller can route rows to a clean table and a
    quarantine table (see ``merchlake.plans.build.write_quarantine``).
    """
    order_keys = (order_headers.select("order_id").distinct()
                  .withColumn("_order_found", F.lit(True)))
    product_keys = broadcast_if_small(products.select("product_id").distinct()
                                      .withColumn("_product_found", F.lit(True)))
    lines = _line_net(order_items)
    j = (lines.join(order_keys, "order_id", "left").join(product_keys, "product_id", "left"))
    q, net = F.col("quantity"), F.col("_net")
    flags = [
        (F.lit("bad_unit_price"), parse_fails("unit_price", "decimal(10,2)")),
        (F.lit("bad_discount"), parse_fails("discount_amount", "decimal(10,2)")),
        (F.lit("missing_product"), F.col("product_id").isNull()),
        (F.lit("unknown_product"), F.col("product_id").isNotNull()
         & F.col("_product_found").isNull()),
        (F.lit("unknown_order"), F.col("_order_found").isNull()),
        (F.lit("bad_quantity"), q.isNull() | (q < 1)),
        (F.lit("missing_net"), net.isNull()),
        (F.lit("negative_net"), F.coalesce(net < 0, F.lit(False))),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(cond, name) for name, cond in flags]),
                                    lambda x: x.isNotNull()))
    out = j.withColumn("reasons", reasons)
    return out.select("order_item_id", "loaded_at",
                      (F.size("reasons") > 0).alias("is_quarantined"), "reasons",
                      "order_id", "product_id", "quantity", "unit_price", "discount_amount")


def quarantine_report(order_items: DataFrame, order_headers: DataFrame,
                      products: DataFrame) -> DataFrame:
    """The quarantine decision per raw line: order_item_id, loaded_at, flag and reasons."""
    return quarantine_order_lines(order_items, order_headers, products).select(
        "order_item_id", F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        "is_quarantined", "reasons")


# --- The audits written for DuckDB over the landed tables (independent check) ---

_DUCK_PRICE = ("CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]{{0,2}})?') "
               "THEN TRY_CAST(trim({c}) AS DECIMAL(10,2)) END")


def _dm(c: str) -> str:
    return _DUCK_PRICE.format(c=c)


_NET = (f"CAST(quantity * {_dm('unit_price')} - {_dm('discount_amount')} AS DECIMAL(18,2))")

AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'missing_key' AS rule, CAST(NULL AS BIGINT) AS row_key, "
    f"'null key' AS detail FROM {t} WHERE {pk} IS NULL\nUNION ALL\n"
    f"SELECT '{t}', 'duplicate_key', CAST({pk} AS BIGINT), 'dup' FROM {t} "
    f"WHERE {pk} IS NOT NULL GROUP BY {pk} HAVING count(*) > 1"
    for t, pk in PRIMARY_KEYS.items())

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.child}' AS table_name, '{r.name}' AS rule, "
    f"CAST(c.{PRIMARY_KEYS[r.child]} AS BIGINT) AS row_key, 'x' AS detail FROM {r.child} c "
    f"WHERE c.{r.column} IS NULL OR NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column})"
    for r in RELATIONSHIPS)

AUDIT_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS rule, CAST({PRIMARY_KEYS[t]} AS BIGINT) AS row_key, "
    f"'x' AS detail FROM {t} WHERE {c} IS NULL OR {c} NOT IN "
    f"({', '.join(repr(v) for v in vals)})"
    for (t, c), vals in ENUMS.items())

AUDIT_ORDER_LINES_SQL = f"""
SELECT 'order_items' AS table_name, 'quantity' AS rule, order_item_id AS row_key, 'x' AS detail
FROM order_items WHERE quantity IS NULL OR quantity < 1
UNION ALL
SELECT 'order_items', 'net_amount', order_item_id, 'x' FROM order_items
WHERE {_NET} IS NULL OR {_NET} < 0
"""

AUDIT_RETURNS_SQL = with_staged("""
SELECT 'order_returns' AS table_name, 'refund_negative' AS rule, return_id AS row_key,
  'x' AS detail FROM stg_returns WHERE return_amount IS NULL OR return_amount < 0
UNION ALL
SELECT 'order_returns', 'quantity', return_id, 'x' FROM stg_returns
WHERE quantity_returned IS NULL OR quantity_returned < 1
UNION ALL
SELECT 'order_returns', 'line_lookup', r.return_id, 'x' FROM stg_returns r
WHERE NOT EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_item_id = r.order_item_id)
UNION ALL
SELECT 'order_returns', 'refund_above_net', r.return_id, 'x' FROM stg_returns r
JOIN cur_items i ON i.order_item_id = r.order_item_id
WHERE i.net_amount IS NULL OR r.return_amount > i.net_amount
""")

AUDIT_INVENTORY_SQL = """
SELECT 'inventory' AS table_name, 'on_hand' AS rule, inventory_id AS row_key, 'x' AS detail
FROM inventory WHERE quantity_on_hand IS NULL OR quantity_on_hand < 0
UNION ALL
SELECT 'inventory', 'reserved', inventory_id, 'x' FROM inventory
WHERE quantity_reserved IS NULL OR quantity_reserved < 0
UNION ALL
SELECT 'inventory', 'available', inventory_id, 'x' FROM inventory
WHERE quantity_on_hand - quantity_reserved IS NULL OR quantity_on_hand - quantity_reserved < 0
"""

AUDIT_BRAND_CONSISTENCY_SQL = """
WITH os AS (SELECT order_id, arg_max(store_id, loaded_at) AS store_id FROM order_headers
            GROUP BY order_id),
sb AS (SELECT store_id, max(brand_id) AS brand_id FROM stores GROUP BY store_id),
pb AS (SELECT product_id, max(brand_id) AS brand_id FROM products GROUP BY product_id)
SELECT 'order_items' AS table_name, 'brand_mismatch' AS rule, i.order_item_id AS row_key,
  'x' AS detail
FROM order_items i LEFT JOIN os ON os.order_id = i.order_id
LEFT JOIN sb ON sb.store_id = os.store_id LEFT JOIN pb ON pb.product_id = i.product_id
WHERE os.order_id IS NULL OR sb.store_id IS NULL OR pb.product_id IS NULL
  OR sb.brand_id IS NULL OR pb.brand_id IS NULL OR sb.brand_id <> pb.brand_id
"""


def _cast_audit_sql() -> str:
    parts = []
    for t, c, target in TYPED_TEXT_COLUMNS:
        if target == "date":
            ok = ("regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  "AND TRY_CAST(trim({c}) AS DATE) IS NOT NULL").format(c=c)
        else:
            ok = f"{_dm(c)} IS NOT NULL"
        parts.append(
            f"SELECT '{t}' AS table_name, CAST({PRIMARY_KEYS[t]} AS BIGINT) AS row_key, "
            f"'{c}' AS column_name, {c} AS raw_value, '{target}' AS target_type FROM {t} "
            f"WHERE {c} IS NOT NULL AND trim({c}) <> '' AND NOT ({ok})")
    return "\nUNION ALL\n".join(parts)


CAST_AUDIT_SQL = _cast_audit_sql()

QUARANTINE_ORDER_LINES_SQL = f"""
WITH l AS (
  SELECT i.order_item_id, CAST(i.loaded_at AS TIMESTAMP) AS loaded_at, list_sort(list_filter([
    CASE WHEN i.unit_price IS NOT NULL AND trim(i.unit_price) <> ''
          AND {_dm('i.unit_price')} IS NULL THEN 'bad_unit_price' END,
    CASE WHEN i.discount_amount IS NOT NULL AND trim(i.discount_amount) <> ''
          AND {_dm('i.discount_amount')} IS NULL THEN 'bad_discount' END,
    CASE WHEN i.product_id IS NULL THEN 'missing_product' END,
    CASE WHEN i.product_id IS NOT NULL AND p.product_id IS NULL THEN 'unknown_product' END,
    CASE WHEN o.order_id IS NULL THEN 'unknown_order' END,
    CASE WHEN i.quantity IS NULL OR i.quantity < 1 THEN 'bad_quantity' END,
    CASE WHEN {_NET.replace('quantity', 'i.quantity').replace('(unit_price', '(i.unit_price').replace('(discount_amount', '(i.discount_amount')} IS NULL THEN 'missing_net' END,
    CASE WHEN {_NET.replace('quantity', 'i.quantity').replace('(unit_price', '(i.unit_price').replace('(discount_amount', '(i.discount_amount')} < 0 THEN 'negative_net' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM order_items i
  LEFT JOIN (SELECT DISTINCT order_id FROM order_headers) o ON o.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = i.product_id)
SELECT order_item_id, loaded_at, len(reasons) > 0 AS is_quarantined, reasons FROM l
"""
