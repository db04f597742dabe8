"""Typed staging of the landed tables.

Each staging transform keeps every raw row (no filter, trim, de-duplication or
default) and only types columns: ids stay 64-bit integers, money text becomes
decimal(10,2) and date text becomes a date under the strict rules of
``merchlake.functions.parsing``. Order lines gain their gross and net amounts
and inventory rows their available quantity.

The select lists are Spark SQL expressions so that the DataFrame transforms and
the stored staging views are defined by the very same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from merchlake.functions.parsing import date_sql, money_sql

# Staged view name for each landed table.
STAGED_NAMES = {
    "brands": "stg_brands", "stores": "stg_stores", "products": "stg_products",
    "customers": "stg_customers", "order_headers": "stg_orders",
    "order_items": "stg_order_items", "order_returns": "stg_returns",
    "inventory": "stg_inventory",
}

_GROSS = "CAST(quantity * unit_price AS DECIMAL(18,2))"

STAGE_EXPRESSIONS: dict[str, list[str]] = {
    "brands": ["brand_id", "brand_code", "brand_name"],
    "stores": ["store_id", "store_name", "brand_id", "store_type", "city", "province",
               "country", f"{date_sql('opened_date')} AS opened_date"],
    "products": ["product_id", "brand_id", "sku", "product_name", "category",
                 f"{money_sql('unit_price')} AS unit_price",
                 f"{money_sql('unit_cost')} AS unit_cost"],
    "customers": ["customer_id", "brand_id", "first_name", "last_name", "email", "city",
                  "province", "loyalty_tier", f"{date_sql('signup_date')} AS signup_date",
                  "CAST(loaded_at AS TIMESTAMP) AS loaded_at"],
    "order_headers": ["order_id", "customer_id", "store_id", "channel",
                      f"{date_sql('order_date')} AS order_date", "order_status",
                      "CAST(loaded_at AS TIMESTAMP) AS loaded_at"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity",
                    f"{money_sql('unit_price')} AS unit_price",
                    f"{money_sql('discount_amount')} AS discount_amount",
                    "CAST(loaded_at AS TIMESTAMP) AS loaded_at"],
    "order_returns": ["return_id", "order_id", "order_item_id", "product_id",
                      f"{date_sql('return_date')} AS return_date", "quantity_returned",
                      f"{money_sql('return_amount')} AS return_amount", "return_reason",
                      "return_note", "CAST(loaded_at AS TIMESTAMP) AS loaded_at"],
    "inventory": ["inventory_id", "store_id", "product_id", "quantity_on_hand",
                  "quantity_reserved", f"{date_sql('snapshot_date')} AS snapshot_date"],
}

# Columns derived from the typed ones, as (name, expression) in output order.
DERIVED_EXPRESSIONS: dict[str, list[tuple[str, str]]] = {
    "order_items": [
        ("gross_amount", _GROSS),
        ("net_amount", f"CAST({_GROSS} - discount_amount AS DECIMAL(18,2))"),
    ],
    "inventory": [("quantity_available", "quantity_on_hand - quantity_reserved")],
}

# Output column order of the staged order lines (loaded_at last).
_OUTPUT_ORDER = {
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    "discount_amount", "gross_amount", "net_amount", "loaded_at"],
}


def staging_select_sql(table: str, source: str) -> str:
    """A SELECT statement staging ``source`` (a stored raw table) as ``table``."""
    typed = ",\n  ".join(STAGE_EXPRESSIONS[table])
    inner = f"SELECT {typed} FROM {source}"
    derived = DERIVED_EXPRESSIONS.get(table)
    if not derived:
        return inner
    extra = ", ".join(f"{expr} AS {name}" for name, expr in derived)
    cols = _OUTPUT_ORDER.get(table)
    if cols:
        derived_names = {name: f"{expr} AS {name}" for name, expr in derived}
        proj = ", ".join(derived_names.get(c, c) for c in cols)
        return f"SELECT {proj} FROM ({inner}) typed"
    return f"SELECT *, {extra} FROM ({inner}) typed"


def stage(table: str, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage one landed table (given by its landed name).

    ``keep`` names extra columns of ``raw`` carried unchanged after the staged ones.
    """
    typed = raw.selectExpr(*STAGE_EXPRESSIONS[table], *keep)
    derived = DERIVED_EXPRESSIONS.get(table)
    if not derived:
        return typed
    typed = typed.selectExpr("*", *[f"{expr} AS {name}" for name, expr in derived])
    cols = _OUTPUT_ORDER.get(table)
    return typed.select(*cols, *keep) if cols else typed


def stage_brands(raw: DataFrame) -> DataFrame:
    return stage("brands", raw)


def stage_stores(raw: DataFrame) -> DataFrame:
    return stage("stores", raw)


def stage_products(raw: DataFrame) -> DataFrame:
    return stage("products", raw)


def stage_customers(raw: DataFrame) -> DataFrame:
    return stage("customers", raw)


def stage_orders(raw: DataFrame) -> DataFrame:
    return stage("order_headers", raw)


def stage_order_items(raw: DataFrame) -> DataFrame:
    return stage("order_items", raw)


def stage_returns(raw: DataFrame) -> DataFrame:
    return stage("order_returns", raw)


def stage_inventory(raw: DataFrame) -> DataFrame:
    return stage("inventory", raw)


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged DataFrames keyed by landed table name."""
    return {name: stage(name, df) for name, df in raw.items()}


# --- The same staging written for DuckDB, used by tests as an independent check ---

_DUCK_MONEY = ("CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]{{0,2}})?') "
               "THEN TRY_CAST(trim({c}) AS DECIMAL(10,2)) END")
_DUCK_DATE = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              "THEN TRY_CAST(trim({c}) AS DATE) END")


def _m(c: str) -> str:
    return _DUCK_MONEY.format(c=c)


def _d(c: str) -> str:
    return _DUCK_DATE.format(c=c)


# Common table expressions (DuckDB dialect) defining every staged table and the
# current versions of orders, lines and customers over the landed tables.
STAGED_TABLES_SQL = f"""
stg_brands AS (SELECT brand_id, brand_code, brand_name FROM brands),
stg_stores AS (SELECT store_id, store_name, brand_id, store_type, city, province, country,
  {_d('opened_date')} AS opened_date FROM stores),
stg_products AS (SELECT product_id, brand_id, sku, product_name, category,
  {_m('unit_price')} AS unit_price, {_m('unit_cost')} AS unit_cost FROM products),
stg_customers AS (SELECT customer_id, brand_id, first_name, last_name, email, city, province,
  loyalty_tier, {_d('signup_date')} AS signup_date, loaded_at FROM customers),
stg_orders AS (SELECT order_id, customer_id, store_id, channel, {_d('order_date')} AS order_date,
  order_status, loaded_at FROM order_headers),
stg_items_typed AS (SELECT order_item_id, order_id, product_id, quantity,
  {_m('unit_price')} AS unit_price, {_m('discount_amount')} AS discount_amount, loaded_at
  FROM order_items),
stg_order_items AS (SELECT order_item_id, order_id, product_id, quantity, unit_price,
  discount_amount, CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross_amount,
  CAST(quantity * unit_price - discount_amount AS DECIMAL(18,2)) AS net_amount, loaded_at
  FROM stg_items_typed),
stg_returns AS (SELECT return_id, order_id, order_item_id, product_id,
  {_d('return_date')} AS return_date, quantity_returned, {_m('return_amount')} AS return_amount,
  return_reason, return_note, loaded_at FROM order_returns),
stg_inventory AS (SELECT inventory_id, store_id, product_id, quantity_on_hand, quantity_reserved,
  {_d('snapshot_date')} AS snapshot_date, quantity_on_hand - quantity_reserved AS quantity_available
  FROM inventory),
cur_orders AS (SELECT * FROM stg_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
cur_items AS (SELECT * FROM stg_order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1),
cur_customers AS (SELECT * FROM stg_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) = 1),
dist_stores AS (SELECT DISTINCT * FROM stg_stores),
kept_lines AS (SELECT i.*, o.customer_id, o.store_id, o.channel, o.order_date, o.order_status
  FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled')
"""


def with_staged(body: str, ctes: str = "") -> str:
    """A DuckDB query over the landed tables with all staged CTEs (and ``ctes``) in scope."""
    extra = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"WITH {STAGED_TABLES_SQL.strip()}{extra}\n{body}"


def duck_ratio(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0,
               result_type: str = "DECIMAL(28,4)") -> str:
    """DuckDB text for round(num / den, places), halves away from zero, exactly.

    DuckDB divides decimals as doubles, so the ratio is formed on scaled integers:
    q = (2|a| + |b|) // (2|b|) with the sign of a / b. NULL when den is 0 or NULL.
    """
    shift = places + den_scale - num_scale
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** shift})"
    b = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    unit = f"CAST('{1 / 10 ** places:.{places}f}' AS DECIMAL({places + 1},{places}))"
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS {result_type}) END")


def _stage_sql(table: str, cols: str) -> str:
    return with_staged(f"SELECT {cols} FROM {table}")


STAGE_BRANDS_SQL = _stage_sql("stg_brands", "*")
STAGE_STORES_SQL = _stage_sql("stg_stores", "*")
STAGE_PRODUCTS_SQL = _stage_sql("stg_products", "*")
STAGE_CUSTOMERS_SQL = _stage_sql("stg_customers", "*")
STAGE_ORDERS_SQL = _stage_sql("stg_orders", "*")
STAGE_ORDER_ITEMS_SQL = _stage_sql("stg_order_items", "*")
STAGE_RETURNS_SQL = _stage_sql("stg_returns", "*")
STAGE_INVENTORY_SQL = _stage_sql("stg_inventory", "*")
