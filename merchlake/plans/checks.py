"""Declared data checks and the reports built from them.

A check returns the failing rows and passes when there are none. The five
generic checks are ``check_not_null``, ``check_unique``, ``check_relationships``,
``check_accepted_values`` and ``check_non_negative``. ``check_report`` evaluates
all 126 declarations over the landed tables, the staged tables and the facts in
few passes: row-level checks of a table are fused into one aggregate (one scan
per table), each unique column is one grouped count and each relationship one
anti join against the distinct parent keys.

Text that is empty after trimming blanks counts as missing, as an empty field of
a landed CSV file would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchlake.operators.joins import broadcast_all_if_small, parent_rows
from merchlake.plans.staging import with_staged
from merchlake.sources.schemas import DIMENSIONS, ENUMS, RELATIONSHIPS, REQUIRED_COLUMNS, UNIQUE_COLUMNS


#: The kinds of check that ``check_report`` evaluates.
KINDS = {"not_null", "unique", "relationships", "accepted_values", "non_negative"}


def missing(df: DataFrame, column: str) -> Column:
    """NULL, or for text, empty after trimming blanks."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return c.isNull() | (F.trim(c) == F.lit(""))
    return c.isNull()


# --- the five generic checks -------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is missing."""
    return df.filter(missing(df, column))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value of ``column`` with its number of rows."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def parent_keys(parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``parent.field``, repeats included: an anti join needs no others."""
    return parent.select(field).filter(F.col(field).isNotNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str, keys: DataFrame | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``.

    ``keys`` may pass the parent's key set already prepared (and size-checked).
    """
    if keys is None:
        keys = parent_keys(parent, field)
    keys = keys.withColumnRenamed(field, column) if field != column else keys
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def accepted_failure(df: DataFrame, column: str, values) -> Column:
    """A present value outside the accepted list (exact match; missing values pass)."""
    return ~missing(df, column) & ~F.col(column).isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each value outside ``values`` with its number of rows; missing values pass."""
    return (df.filter(accepted_failure(df, column, values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """One ``failing_value`` per row below zero; zero and NULL pass."""
    return df.filter(F.col(column) < 0).select(F.col(column).alias("failing_value"))


# --- reports over the landed tables ------------------------------------------

def not_null_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing-value count and pass/fail for each of the 32 required raw columns.

    One aggregate per table counts all its required columns in a single scan.
    """
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        df = raw[table]
        counts = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
            for c in cols])).alias("_r")).select("_r.*")
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "failures"))
    out = _union(parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Every value repeated in a declared unique raw column, with its occurrences."""
    parts = []
    for table, column in UNIQUE_COLUMNS:
        dup = check_unique(raw[table], column)
        parts.append(dup.select(F.lit(table).alias("table_name"),
                                F.lit(column).alias("column_name"),
                                F.col(column).cast("string").alias("key_value"),
                                F.col("occurrences").cast("bigint")))
    return _union(parts)


def orphan_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw child rows whose non-NULL foreign key has no parent, for the 12 relationships."""
    parts = []
    keys = parent_rows(raw, {(r.parent, r.parent_column) for r in RELATIONSHIPS})
    for rel in RELATIONSHIPS:
        child = raw[rel.child]
        first = child.columns[0]
        orphans = check_relationships(child.select(first, rel.column), rel.column,
                                      raw[rel.parent], rel.parent_column,
                                      keys[(rel.parent, rel.parent_column)])
        parts.append(orphans.select(F.lit(rel.child).alias("table_name"),
                                    F.lit(rel.column).alias("column_name"),
                                    F.col(first).cast("bigint").alias("row_key"),
                                    F.col(rel.column).cast("bigint").alias("key_value")))
    return _union(parts)


def accepted_values_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Each value outside its accepted list for the six enumerated raw columns."""
    parts = []
    for (table, column), values in ENUMS.items():
        bad = check_accepted_values(raw[table], column, values)
        parts.append(bad.select(F.lit(table).alias("table_name"),
                                F.lit(column).alias("column_name"),
                                F.col(column).alias("value"),
                                F.col("row_count").cast("bigint")))
    return _union(parts)


# Declared non-negative measures of the staged tables and the facts.
NON_NEGATIVE = (
    ("stg_products", "unit_price"), ("stg_products", "unit_cost"),
    ("stg_order_items", "net_amount"), ("stg_returns", "return_amount"),
    ("stg_inventory", "quantity_available"),
    ("fct_daily_sales", "gross_sales"), ("fct_daily_sales", "net_sales"),
    ("fct_store_performance", "net_sales"), ("fct_store_performance", "avg_order_value"),
    ("fct_inventory_availability", "quantity_available"),
    ("fct_return_rates", "units_sold"), ("fct_return_rates", "units_returned"),
    ("fct_return_rates", "return_amount"), ("fct_return_rates", "return_rate"),
)


def negative_measure_report(models: dict[str, DataFrame]) -> DataFrame:
    """Every negative value of the 14 declared non-negative measures.

    ``models`` maps staged and fact table names (stg_..., fct_...) to DataFrames.
    """
    parts = []
    for table, column in NON_NEGATIVE:
        bad = check_non_negative(models[table], column)
        parts.append(bad.select(F.lit(table).alias("table_name"),
                                F.lit(column).alias("column_name"),
                                F.col("failing_value").cast("decimal(38,4)")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- all 126 declarations ------------------------------------------------------

@dataclass(frozen=True)
class Check:
    layer: str
    table: str
    column: str
    kind: str          # not_null | unique | relationships | accepted_values | non_negative
    parent: str | None = None
    parent_column: str | None = None
    values: tuple[str, ...] = ()


def _declarations() -> list[Check]:
    out: list[Check] = []
    for table, cols in REQUIRED_COLUMNS.items():
        out += [Check("raw", table, c, "not_null") for c in cols]
    out += [Check("raw", t, c, "unique") for t, c in UNIQUE_COLUMNS]
    out += [Check("raw", r.child, r.column, "relationships", r.parent, r.parent_column)
            for r in RELATIONSHIPS]
    out += [Check("raw", t, c, "accepted_values", values=v) for (t, c), v in ENUMS.items()]

    staging_not_null = {
        "stg_brands": ("brand_id",), "stg_stores": ("store_id", "brand_id"),
        "stg_products": ("product_id", "sku"), "stg_customers": ("customer_id",),
        "stg_orders": ("order_id",), "stg_order_items": ("order_item_id", "net_amount"),
        "stg_returns": ("return_id", "return_amount"),
        "stg_inventory": ("inventory_id", "quantity_available"),
    }
    for t, cols in staging_not_null.items():
        out += [Check("staging", t, c, "not_null") for c in cols]
    staging_unique = (("stg_brands", "brand_id"), ("stg_stores", "store_id"),
                      ("stg_products", "product_id"), ("stg_products", "sku"),
                      ("stg_customers", "customer_id"), ("stg_orders", "order_id"),
                      ("stg_order_items", "order_item_id"), ("stg_returns", "return_id"),
                      ("stg_inventory", "inventory_id"))
    out += [Check("staging", t, c, "unique") for t, c in staging_unique]
    staging_rel = (("stg_stores", "brand_id", "stg_brands"),
                   ("stg_products", "brand_id", "stg_brands"),
                   ("stg_customers", "brand_id", "stg_brands"),
                   ("stg_orders", "customer_id", "stg_customers"),
                   ("stg_orders", "store_id", "stg_stores"),
                   ("stg_order_items", "order_id", "stg_orders"),
                   ("stg_order_items", "product_id", "stg_products"),
                   ("stg_returns", "order_item_id", "stg_order_items"),
                   ("stg_inventory", "store_id", "stg_stores"),
                   ("stg_inventory", "product_id", "stg_products"))
    out += [Check("staging", t, c, "relationships", p, c) for t, c, p in staging_rel]
    out += [Check("staging", "stg_stores", "store_type", "accepted_values",
                  values=ENUMS[("stores", "store_type")]),
            Check("staging", "stg_customers", "loyalty_tier", "accepted_values",
                  values=ENUMS[("customers", "loyalty_tier")]),
            Check("staging", "stg_orders", "channel", "accepted_values",
                  values=ENUMS[("order_headers", "channel")]),
            Check("staging", "stg_orders", "order_status", "accepted_values",
                  values=ENUMS[("order_headers", "order_status")])]
    out += [Check("staging", t, c, "non_negative") for t, c in NON_NEGATIVE
            if t.startswith("stg_")]

    mart_not_null = (("fct_daily_sales", "daily_sales_key"), ("fct_daily_sales", "order_date"),
                     ("fct_daily_sales", "net_sales"), ("fct_store_performance", "store_id"),
                     ("fct_inventory_availability", "inventory_id"),
                     ("fct_inventory_availability", "quantity_available"),
                     ("fct_return_rates", "product_id"))
    out += [Check("marts", t, c, "not_null") for t, c in mart_not_null]
    mart_unique = (("fct_daily_sales", "daily_sales_key"), ("fct_store_performance", "store_id"),
                   ("fct_inventory_availability", "inventory_id"),
                   ("fct_return_rates", "product_id"))
    out += [Check("marts", t, c, "unique") for t, c in mart_unique]
    mart_rel = (("fct_store_performance", "store_id", "stg_stores"),
                ("fct_inventory_availability", "store_id", "stg_stores"),
                ("fct_inventory_availability", "product_id", "stg_products"),
                ("fct_return_rates", "brand_id", "stg_brands"))
    out += [Check("marts", t, c, "relationships", p, c) for t, c, p in mart_rel]
    out += [Check("marts", "fct_daily_sales", "channel", "accepted_values",
                  values=ENUMS[("order_headers", "channel")])]
    out += [Check("marts", t, c, "non_negative") for t, c in NON_NEGATIVE
            if t.startswith("fct_")]
    return out


DECLARED_CHECKS: tuple[Check, ...] = tuple(_declarations())


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _failure_sql(ck: Check, is_text: bool) -> str:
    c = f"`{ck.column}`"
    missing_sql = f"({c} IS NULL OR trim({c}) = '')" if is_text else f"({c} IS NULL)"
    if ck.kind == "not_null":
        return missing_sql
    if ck.kind == "non_negative":
        return f"({c} < 0)"
    values = ", ".join(_sql_text(v) for v in ck.values)
    return f"(NOT {missing_sql} AND {c} NOT IN ({values}))"


def check_report(models: dict[str, DataFrame],
                 checks: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """One pass/fail row per declared check: layer, table, column, check, failures, status.

    ``models`` maps every table a check names (landed, staged and fact tables) to
    its DataFrame. Failures equal the row counts of the generic checks: missing
    or negative rows, distinct values outside a list, repeated values and orphan
    child rows; every declaration yields a row, zero failures included.

    All checks are planned as one Spark SQL statement with few shuffles:

    * row-level checks (not-null, non-negative, accepted values) scan each table
      once, emitting only failing cells tagged with their check id;
    * unique checks of every column meet in one grouped count;
    * relationships to parents proven small are broadcast anti joins (the child
      is never shuffled); all others share one anti join on (check, key).
    """
    import uuid

    unknown = sorted({ck.kind for ck in checks} - KINDS)
    if unknown:
        raise ValueError(f"unknown kinds of check: {', '.join(unknown)}; known are {', '.join(sorted(KINDS))}")
    spark = next(iter(models.values())).sparkSession
    tag = uuid.uuid4().hex[:8]
    used = sorted({ck.table for ck in checks} | {ck.parent for ck in checks if ck.parent})
    view = {name: f"_chk_{tag}_{name}" for name in used}
    for name in used:
        models[name].createOrReplaceTempView(view[name])
    text_cols = {name: {c for c, t in models[name].dtypes if t == "string"} for name in used}

    failure_parts = []
    by_table: dict[str, list[int]] = {}
    for i, ck in enumerate(checks):
        if ck.kind in ("not_null", "non_negative", "accepted_values"):
            by_table.setdefault(ck.table, []).append(i)
    for table, ids in by_table.items():
        cells = ", ".join(
            f"CASE WHEN {_failure_sql(checks[i], checks[i].column in text_cols[table])} "
            f"THEN named_struct('_c', {i}, '_v', CAST(`{checks[i].column}` AS STRING)) END"
            for i in ids)
        failure_parts.append(
            f"SELECT inline(filter(array({cells}), x -> x IS NOT NULL)) FROM {view[table]}")
    accepted = [i for i, ck in enumerate(checks) if ck.kind == "accepted_values"]
    row_level = None
    if failure_parts:
        row_level = (
            "SELECT _c, CASE WHEN _c IN (" + (", ".join(map(str, accepted)) or "-1") + ") "
            "THEN count(DISTINCT _v) ELSE count(*) END AS failures FROM ("
            + " UNION ALL ".join(failure_parts) + ") GROUP BY _c")

    uniq = [f"SELECT {i} AS _c, CAST(`{ck.column}` AS STRING) AS _v FROM {view[ck.table]} "
            f"WHERE `{ck.column}` IS NOT NULL"
            for i, ck in enumerate(checks) if ck.kind == "unique"]
    unique_sql = None
    if uniq:
        unique_sql = ("SELECT _c, count(*) AS failures FROM (SELECT _c, _v FROM ("
                      + " UNION ALL ".join(uniq)
                      + ") GROUP BY _c, _v HAVING count(*) > 1) GROUP BY _c")

    rels = [(i, ck) for i, ck in enumerate(checks) if ck.kind == "relationships"]
    rel_sql = None
    if rels:
        # Staged tables keep every row of their raw table, so they are dimensions alike.
        dims = {(ck.parent, ck.parent_column): models[ck.parent].select(ck.parent_column)
                .filter(F.col(ck.parent_column).isNotNull()) for _, ck in rels
                if ck.parent.removeprefix("stg_") in DIMENSIONS}
        sized = broadcast_all_if_small(dims)
        small = {k for k in dims if sized[k] is not dims[k]}
        orphan_parts, big_children, big_parents = [], [], []
        for i, ck in rels:
            child = (f"SELECT CAST(`{ck.column}` AS BIGINT) AS _k FROM {view[ck.table]} "
                     f"WHERE `{ck.column}` IS NOT NULL")
            # An anti join needs no distinct parent keys; skipping it saves a shuffle.
            parent = (f"SELECT CAST(`{ck.parent_column}` AS BIGINT) AS _k "
                      f"FROM {view[ck.parent]} WHERE `{ck.parent_column}` IS NOT NULL")
            if (ck.parent, ck.parent_column) in small:
                orphan_parts.append(
                    f"SELECT /*+ BROADCAST(p) */ {i} AS _c FROM ({child}) c "
                    f"LEFT ANTI JOIN ({parent}) p ON c._k = p._k")
            else:
                big_children.append(f"SELECT {i} AS _c, _k FROM ({child})")
                big_parents.append(f"SELECT {i} AS _c, _k FROM ({parent})")
        if big_children:
            orphan_parts.append(
                "SELECT c._c FROM (" + " UNION ALL ".join(big_children) + ") c LEFT ANTI JOIN ("
                + " UNION ALL ".join(big_parents) + ") p ON c._c = p._c AND c._k = p._k")
        rel_sql = ("SELECT _c, count(*) AS failures FROM ("
                   + " UNION ALL ".join(orphan_parts) + ") GROUP BY _c")

    meta = ", ".join(f"({i}, '{ck.layer}', '{ck.table}', '{ck.column}', '{ck.kind}')"
                     for i, ck in enumerate(checks))
    found = " UNION ALL ".join(f"({q})" for q in (row_level, unique_sql, rel_sql) if q)
    sql = (f"SELECT m.layer, m.table_name, m.column_name, m.check_name, "
           f"CAST(coalesce(f.failures, 0) AS BIGINT) AS failures, "
           f"CASE WHEN coalesce(f.failures, 0) = 0 THEN 'pass' ELSE 'fail' END AS status "
           f"FROM (VALUES {meta}) AS m(_c, layer, table_name, column_name, check_name) "
           f"LEFT JOIN ({found}) f ON m._c = f._c ORDER BY m._c")
    out = spark.sql(sql)
    for name in used:
        spark.catalog.dropTempView(view[name])
    return out


# --- The reports written for DuckDB over the landed tables (independent check) ---

def _duck_missing(table: str, column: str) -> str:
    from merchlake.sources.schemas import RAW_COLUMNS
    is_text = dict(RAW_COLUMNS[table])[column] == T.StringType()
    return f"({column} IS NULL OR trim({column}) = '')" if is_text else f"({column} IS NULL)"


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_duck_missing(t, c)}) AS BIGINT) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {_duck_missing(t, c)}) = 0 THEN 'pass' ELSE 'fail' END "
    f"AS status FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS)

ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.child}' AS table_name, '{r.column}' AS column_name, "
    f"CAST(c.{PK} AS BIGINT) AS row_key, CAST(c.{r.column} AS BIGINT) AS key_value "
    f"FROM {r.child} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column})"
    for r in RELATIONSHIPS for PK in [
        {"stores": "store_id", "products": "product_id", "customers": "customer_id",
         "order_headers": "order_id", "order_items": "order_item_id",
         "order_returns": "return_id", "inventory": "inventory_id"}[r.child]])

ACCEPTED_VALUES_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL AND trim({c}) <> '' AND {c} NOT IN "
    f"({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for (t, c), vals in ENUMS.items())


def _negative_measure_sql() -> str:
    from merchlake.plans.marts import (DAILY_SALES_BODY, PRODUCT_RETURN_RATES_BODY,
                                       STORE_PERFORMANCE_BODY)
    ctes = (f"fct_daily_sales AS ({DAILY_SALES_BODY}), "
            f"fct_store_performance AS ({STORE_PERFORMANCE_BODY}), "
            f"fct_return_rates AS ({PRODUCT_RETURN_RATES_BODY}), "
            "fct_inventory_availability AS (SELECT v.quantity_available FROM stg_inventory v "
            "JOIN stg_stores s ON v.store_id = s.store_id "
            "JOIN stg_products p ON v.product_id = p.product_id "
            "JOIN stg_brands b ON s.brand_id = b.brand_id)")
    body = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST({c} AS DECIMAL(38,4)) AS failing_value FROM {t} WHERE {c} < 0"
        for t, c in NON_NEGATIVE)
    return with_staged(body, ctes=ctes)


NEGATIVE_MEASURE_REPORT_SQL = _negative_measure_sql()


def duck_check_failures(ck: Check) -> str:
    """DuckDB scalar subquery counting the failures of one declared check."""
    c, t = ck.column, ck.table
    missing_sql = f"({c} IS NULL OR trim(CAST({c} AS VARCHAR)) = '')"
    if ck.kind == "not_null":
        return f"(SELECT count(*) FROM {t} WHERE {missing_sql})"
    if ck.kind == "non_negative":
        return f"(SELECT count(*) FROM {t} WHERE {c} < 0)"
    if ck.kind == "unique":
        return (f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
                f"GROUP BY {c} HAVING count(*) > 1))")
    if ck.kind == "accepted_values":
        values = ", ".join(repr(v) for v in ck.values)
        return (f"(SELECT count(DISTINCT {c}) FROM {t} WHERE NOT {missing_sql} "
                f"AND {c} NOT IN ({values}))")
    return (f"(SELECT count(*) FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ck.parent} p WHERE p.{ck.parent_column} = x.{c}))")


def duck_fact_ctes() -> str:
    """The four facts as DuckDB common table expressions named like the stored tables."""
    from merchlake.plans.marts import (DAILY_SALES_BODY, INVENTORY_AVAILABILITY_BODY,
                                       PRODUCT_RETURN_RATES_BODY, STORE_PERFORMANCE_BODY)
    return (f"fct_daily_sales AS ({DAILY_SALES_BODY}), "
            f"fct_store_performance AS ({STORE_PERFORMANCE_BODY}), "
            f"fct_inventory_availability AS ({INVENTORY_AVAILABILITY_BODY}), "
            f"fct_return_rates AS ({PRODUCT_RETURN_RATES_BODY})")


def _check_report_sql() -> str:
    parts = [f"SELECT '{ck.layer}' AS layer, '{ck.table}' AS table_name, "
             f"'{ck.column}' AS column_name, '{ck.kind}' AS check_name, "
             f"CAST({duck_check_failures(ck)} AS BIGINT) AS failures"
             for ck in DECLARED_CHECKS]
    body = ("SELECT layer, table_name, column_name, check_name, failures, "
            "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
            + "\nUNION ALL\n".join(parts) + ") r")
    return with_staged(body, ctes=duck_fact_ctes())


CHECK_REPORT_SQL = _check_report_sql()
