"""Whole-build jobs: load the landed tables, publish staging views, build and check
everything layer by layer, publish month partitions, quarantine lines, and keep
daily sales up to date incrementally.

These are the only plans with side effects. Every location is an argument; jobs
write only below it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchlake.operators.merge import (BUCKET_COL, read_current, read_version, replace_buckets,
                                       remove_superseded, upsert_latest, with_bucket,
                                       write_version)
from merchlake.plans import checks, marts
from merchlake.plans.staging import STAGED_NAMES, staging_select_sql
from merchlake.plans.staging import with_staged as _with_staged
from merchlake.sources.catalog import (ensure_database, publish_table, publish_view,
                                       read_model)
from merchlake.sources.raw import read_raw
from merchlake.sources.schemas import RAW_TABLES
from merchlake.session import shared_dir

COUNT_SCHEMA = "table_name string, row_count bigint"
VIEW_COUNT_SCHEMA = "view_name string, row_count bigint"


def load_raw_tables(spark: SparkSession, folder: str, database: str,
                    location: str) -> DataFrame:
    """Validate all eight landed tables, then store each whole as ``database.<name>``.

    Every input is read and checked against its declared columns before the
    first write, so a missing table or column stores nothing. Tables are written
    concurrently; row counts come from the stored files.
    """
    raw = {name: read_raw(spark, folder, name) for name in RAW_TABLES}
    ensure_database(spark, database, location)
    counts = publish_tables(raw, database, location)
    return spark.createDataFrame([(n, counts[n]) for n in raw], COUNT_SCHEMA)


def publish_tables(frames: dict[str, DataFrame], database: str, location: str,
                   parallelism: int = 4) -> dict[str, int]:
    """Store several tables concurrently (independent Spark jobs from a few threads);
    return the row count of each, read from the stored Parquet footers."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, df = item
        publish_table(df, name, database, location)
        return name, read_model(df.sparkSession, name, database).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(pool.map(write, frames.items()))


def publish_staging_views(spark: SparkSession, database: str) -> DataFrame:
    """Define the eight staging views over the stored raw tables; count their rows."""
    for raw_name, view in STAGED_NAMES.items():
        publish_view(spark, view, staging_select_sql(raw_name, f"{database}.{raw_name}"),
                     database)
    # One job counts every view.
    counts = None
    for view in STAGED_NAMES.values():
        c = read_model(spark, view, database).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(view).alias("view_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    got = {r["view_name"]: r["row_count"] for r in counts.collect()}
    return spark.createDataFrame([(v, got[v]) for v in STAGED_NAMES.values()],
                                 VIEW_COUNT_SCHEMA)


FACT_NAMES = ("fct_daily_sales", "fct_store_performance", "fct_inventory_availability",
              "fct_return_rates")

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("layer", T.StringType()),
    T.StructField("step_type", T.StringType()), T.StructField("object_name", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("check_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType()),
])


def _facts_from_views(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    v = {raw: read_model(spark, view, database) for raw, view in STAGED_NAMES.items()}
    return {
        "fct_daily_sales": marts.daily_sales(v["order_items"], v["order_headers"], v["stores"],
                                             v["brands"]),
        "fct_store_performance": marts.store_performance(v["order_items"], v["order_headers"],
                                                         v["stores"], v["brands"]),
        "fct_inventory_availability": marts.inventory_availability(
            v["inventory"], v["stores"], v["products"], v["brands"]),
        "fct_return_rates": marts.product_return_rates(v["order_items"], v["order_headers"],
                                                       v["order_returns"], v["products"],
                                                       v["brands"]),
    }


def checked_build(spark: SparkSession, folder: str, database: str, location: str,
                  stop_on_failure: bool = True) -> DataFrame:
    """Load, stage, build facts and check each layer in ``database``; one row per step.

    Layers run in order (raw tables, staging views, fact tables), each followed
    by its declared checks. A failed check fails the layer; later layers are
    then reported as skipped (unless ``stop_on_failure`` is False). Checks of a
    layer are evaluated together by ``checks.check_report`` and read the stored
    tables, not the plans that built them.
    """
    steps: list[tuple] = []
    layer_checks = {layer: tuple(c for c in checks.DECLARED_CHECKS if c.layer == layer)
                    for layer in ("raw", "staging", "marts")}

    def add(layer, step_type, obj, status, rows=None, column=None, check=None):
        steps.append((len(steps) + 1, layer, step_type, obj, column, check, status, rows))

    def run_checks(layer: str, models: dict[str, DataFrame]) -> bool:
        rows = checks.check_report(models, layer_checks[layer]).collect()
        ok = True
        for r in rows:
            add(layer, "check", r["table_name"], r["status"], r["failures"], r["column_name"],
                r["check_name"])
            ok = ok and r["status"] == "pass"
        return ok

    def skip(layer: str, objects: Sequence[tuple[str, str]]):
        for step_type, obj in objects:
            add(layer, step_type, obj, "skipped")
        for c in layer_checks[layer]:
            add(layer, "check", c.table, "skipped", None, c.column, c.kind)

    loaded = load_raw_tables(spark, folder, database, location).collect()
    for r in loaded:
        add("raw", "load", r["table_name"], "success", r["row_count"])
    raw_models = {n: read_model(spark, n, database) for n in RAW_TABLES}
    ok = run_checks("raw", raw_models)

    view_objs = [("view", v) for v in STAGED_NAMES.values()]
    fact_objs = [("table", f) for f in FACT_NAMES]
    if not ok and stop_on_failure:
        skip("staging", view_objs)
        skip("marts", fact_objs)
        return spark.createDataFrame(steps, STEP_SCHEMA)

    views = publish_staging_views(spark, database).collect()
    for r in views:
        add("staging", "view", r["view_name"], "success", r["row_count"])
    staged_models = dict(raw_models)
    staged_models.update({v: read_model(spark, v, database) for v in STAGED_NAMES.values()})
    ok = run_checks("staging", staged_models)
    if not ok and stop_on_failure:
        skip("marts", fact_objs)
        return spark.createDataFrame(steps, STEP_SCHEMA)

    fact_counts = publish_tables(_facts_from_views(spark, database), database, location)
    for name in FACT_NAMES:
        add("marts", "table", name, "success", fact_counts[name])
    mart_models = dict(staged_models)
    mart_models.update({f: read_model(spark, f, database) for f in FACT_NAMES})
    run_checks("marts", mart_models)
    return spark.createDataFrame(steps, STEP_SCHEMA)


# --- month partitions of daily sales ------------------------------------------

def publish_daily_sales_partitions(daily: DataFrame, path: str) -> DataFrame:
    """Write daily sales below ``path`` partitioned by order month, replacing only the
    months present in ``daily``; return everything stored there afterwards."""
    with_month = daily.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    (with_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(path))
    schema = T.StructType([T.StructField("order_month", T.StringType())]
                          + [f for f in daily.schema.fields])
    stored = daily.sparkSession.read.schema(schema).parquet(path)
    return stored.select("order_month", *daily.columns)


# --- quarantine of order lines -------------------------------------------------

def write_quarantine(decisions: DataFrame, path: str) -> DataFrame:
    """Store lines from ``audits.quarantine_order_lines`` in one pass, clean and quarantined
    ones in folders of their own; return every stored line with its flag and reasons.

    Quarantined lines keep their raw values; clean ones have no reasons.
    """
    version = write_version(decisions, path, "is_quarantined")
    return decisions.sparkSession.read.schema(decisions.schema).parquet(version).select(
        "order_item_id", F.col("loaded_at").cast("timestamp").alias("loaded_at"), "is_quarantined",
        F.when(F.col("is_quarantined"), F.col("reasons"))
        .otherwise(F.array().cast("array<string>")).alias("reasons"))


# --- incremental daily sales ------------------------------------------------------

def _progress(spark: SparkSession, state: str):
    df = read_version(spark, os.path.join(state, "progress"))
    if df is None:
        return None
    return df.agg(F.max("batch_end")).first()[0]


def _record_progress(spark: SparkSession, state: str, end) -> None:
    """Note that all rows loaded up to ``end`` are merged."""
    write_version(spark.createDataFrame([(end,)], "batch_end timestamp"), os.path.join(state, "progress"))


def _batches(batch_ends: Sequence, lower=None) -> Iterator[tuple]:
    """End and condition of each batch of ``loaded_at`` after ``lower``."""
    for end in sorted(batch_ends):
        if lower is None or end > lower:
            new = F.col("loaded_at") <= F.lit(end)
            yield end, new if lower is None else new & (F.col("loaded_at") > F.lit(lower))
            lower = end


def _date_eq(left: DataFrame, right: DataFrame, col: str, how: str) -> DataFrame:
    return left.join(right, left[col].eqNullSafe(right["_d"]), how)


def apply_sales_batch(spark: SparkSession, state: str, batch_orders: DataFrame,
                      batch_items: DataFrame, stores: DataFrame, brands: DataFrame,
                      batch_name: str, buckets: int = 16) -> None:
    """Merge one batch of staged order and line rows and refresh the daily groups it touches.

    Touched groups are the order dates of the affected orders before and after
    the merge; those dates are recomputed from the current tables and replace
    their stored rows, so corrected or cancelled orders leave their old groups
    and groups left without lines disappear. The dates before the merge are stored
    under ``batch_name`` first: a batch applied again after a stop still knows them.
    """
    orders_path = os.path.join(state, "current_orders")
    items_path = os.path.join(state, "current_items")
    daily_path = os.path.join(state, "daily_sales")
    ids = (batch_orders.select("order_id").unionByName(batch_items.select("order_id"))
           .distinct())
    dates_path = os.path.join(state, "dates_before", batch_name)
    before = read_current(spark, orders_path)
    old_dates = read_version(spark, dates_path)
    if old_dates is None and before is not None:
        write_version(before.join(ids, "order_id", "left_semi")
                      .select(F.col("order_date").alias("_d")).distinct(), dates_path)
        old_dates = read_version(spark, dates_path)
    upsert_latest(spark, batch_orders, orders_path, "order_id", buckets=buckets)
    upsert_latest(spark, batch_items, items_path, "order_item_id", buckets=buckets)
    cur_orders = read_current(spark, orders_path)
    cur_items = read_current(spark, items_path)
    if cur_orders is None or cur_items is None:
        return
    new_dates = (cur_orders.join(ids, "order_id", "left_semi")
                 .select(F.col("order_date").alias("_d")).distinct())
    touched = new_dates if old_dates is None else new_dates.unionByName(old_dates).distinct()
    touched = touched.checkpoint(eager=True)
    touched_orders = _date_eq(cur_orders, F.broadcast(touched), "order_date",
                              "left_semi")
    fresh = marts.daily_sales(cur_items, touched_orders, stores.distinct(), brands.distinct())
    stored = read_version(spark, daily_path)
    if stored is None:
        result = fresh
    else:
        kept = _date_eq(stored, F.broadcast(touched), "order_date", "left_anti")
        result = kept.unionByName(fresh)
    write_version(result, daily_path)


def incremental_daily_sales(spark: SparkSession, order_headers: DataFrame,
                            order_items: DataFrame, stores: DataFrame, brands: DataFrame,
                            state: str, batch_ends: Sequence) -> DataFrame:
    """Process staged rows in batches of ``loaded_at`` up to each of ``batch_ends``.

    Progress is recorded after each batch; a rerun resumes after the last
    recorded batch end, and a batch interrupted before its record is simply
    applied again, which the idempotent merges allow.
    """
    shared_dir(spark)
    done = _progress(spark, state)
    lower = done
    for end in sorted(batch_ends):
        if done is not None and end <= done:
            continue
        def window(df):
            cond = F.col("loaded_at") <= F.lit(end)
            if lower is not None:
                cond = cond & (F.col("loaded_at") > F.lit(lower))
            return df.filter(cond)
        apply_sales_batch(spark, state, window(order_headers), window(order_items),
                          stores, brands, end.strftime("%Y%m%dT%H%M%S%f"))
        _record_progress(spark, state, end)
        lower = end
    stored = read_version(spark, os.path.join(state, "daily_sales"))
    if stored is None:
        empty = order_items.limit(0)
        return marts.daily_sales(empty, order_headers.limit(0), stores, brands)
    return stored


def monthly_batch_ends(order_headers: DataFrame, order_items: DataFrame,
                       months: int = 3) -> list:
    """Batch boundaries every ``months`` months of ``loaded_at``, ending at the last row."""
    span = (order_headers.select("loaded_at").unionByName(order_items.select("loaded_at"))
            .agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first())
    if span["lo"] is None:
        return []
    import datetime as dt
    ends = []
    y, m = span["lo"].year, span["lo"].month
    while True:
        m += months
        while m > 12:
            y, m = y + 1, m - 12
        end = dt.datetime(y, m, 1)
        if end > span["hi"]:
            ends.append(span["hi"])
            return ends
        ends.append(end)


# --- The build outputs written for DuckDB over the landed tables (independent check) ---


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in RAW_TABLES)

PUBLISH_STAGING_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{STAGED_NAMES[t]}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in RAW_TABLES)

PUBLISH_DAILY_SALES_PARTITIONS_SQL = _with_staged(
    f"SELECT strftime(order_date, '%Y-%m') AS order_month, * FROM ({marts.DAILY_SALES_BODY}) d")

INCREMENTAL_DAILY_SALES_SQL = _with_staged("""
SELECT o.order_date, b.brand_id, b.brand_name, o.channel,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
  CAST(sum(i.quantity) AS BIGINT) AS unit_count,
  CAST(sum(i.gross_amount) AS DECIMAL(28,2)) AS gross_sales,
  CAST(sum(i.discount_amount) AS DECIMAL(28,2)) AS total_discount,
  CAST(sum(i.net_amount) AS DECIMAL(28,2)) AS net_sales,
  CAST(o.order_date AS VARCHAR) || '|' || CAST(b.brand_id AS VARCHAR) || '|' || o.channel
    AS daily_sales_key
FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
JOIN dist_stores s ON o.store_id = s.store_id
JOIN (SELECT DISTINCT * FROM stg_brands) b ON s.brand_id = b.brand_id
WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
GROUP BY o.order_date, b.brand_id, b.brand_name, o.channel
""")

STREAM_ORDER_ITEMS_INGEST_SQL = _with_staged("""
SELECT i.* FROM cur_items i JOIN order_items r
  ON r.order_item_id = i.order_item_id AND r.loaded_at = i.loaded_at
WHERE NOT ((r.unit_price IS NOT NULL AND trim(r.unit_price) <> '' AND i.unit_price IS NULL)
        OR (r.discount_amount IS NOT NULL AND trim(r.discount_amount) <> ''
            AND i.discount_amount IS NULL))
QUALIFY row_number() OVER (PARTITION BY i.order_item_id) = 1
""")

STREAM_DAILY_SALES_SQL = _with_staged("""
SELECT o.order_date, b.brand_id, o.channel, CAST(count(DISTINCT o.order_id) AS BIGINT)
    AS order_count,
  CAST(sum(f.quantity) AS BIGINT) AS unit_count, CAST(sum(f.net_amount) AS DECIMAL(28,2))
    AS net_sales
FROM (SELECT * FROM stg_order_items
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at) = 1) f
JOIN cur_orders o ON o.order_id = f.order_id
JOIN dist_stores s ON s.store_id = o.store_id
JOIN (SELECT DISTINCT * FROM stg_brands) b ON b.brand_id = s.brand_id
WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
  AND f.loaded_at < CAST(o.order_date + 8 AS TIMESTAMP)
GROUP BY o.order_date, b.brand_id, o.channel
""")


# --- stored current-version tables ---------------------------------------------

def maintain_current(spark: SparkSession, staged: DataFrame, key: str, path: str,
                     batch_ends: Sequence, buckets: int = 16) -> DataFrame:
    """Merge ``staged`` rows into the current table at ``path`` batch by batch.

    Batches are the rows with ``loaded_at`` up to each of ``batch_ends`` (after
    the previous end). Each merge is idempotent, so a batch that is rerun or
    restarted leaves the same table; the result is the latest row per ``key``
    whatever the batch boundaries. A later run continues after the last batch.
    """
    shared_dir(spark)
    for end, new in _batches(batch_ends, _progress(spark, path)):
        upsert_latest(spark, staged.filter(new), path, key, buckets=buckets)
        _record_progress(spark, path, end)
    stored = read_current(spark, path)
    if stored is None:
        return staged.limit(0)
    return stored.select(*[c for c in staged.columns if c != BUCKET_COL])


def load_time_batches(staged: DataFrame, months: int | None = 12) -> list:
    """Batch ends every ``months`` months of ``loaded_at``, the last at the newest row;
    with ``months`` None, a single batch ending at the newest row."""
    if months is None:
        newest = staged.agg(F.max("loaded_at")).first()[0]
        return [] if newest is None else [newest]
    return monthly_batch_ends(staged.select("loaded_at"), staged.select("loaded_at").limit(0),
                              months=months)


def maintain_tier_history(spark: SparkSession, customers: DataFrame, path: str,
                          batch_ends: Sequence, buckets: int = 16) -> DataFrame:
    """Keep a stored loyalty-tier history up to date, batch by batch.

    Two stores below ``path``, both bucketed by customer: the distinct tier
    deliveries, and the history derived from them. A batch adds its deliveries
    to the buckets it touches and rebuilds the history of those buckets only, so
    a new tier closes the open interval, an unchanged tier extends it, and a
    delivery that arrives late still lands in the right place.
    """
    import os

    from merchlake.plans.current import customer_tier_history

    deliveries_path = os.path.join(path, "deliveries")
    history_path = os.path.join(path, "history")
    shared_dir(spark)
    for end, new in _batches(batch_ends):
        batch = customers.filter(new).select("customer_id", "loyalty_tier", "loaded_at").distinct()
        merged = replace_buckets(batch, deliveries_path, "customer_id", buckets, DataFrame.distinct)
        if merged is not None:
            # Whole buckets of deliveries, so their histories replace what is stored.
            write_version(with_bucket(customer_tier_history(merged), "customer_id", buckets),
                          history_path, BUCKET_COL)
    stored = read_current(spark, history_path)
    if stored is None:
        return customer_tier_history(customers.limit(0))
    return stored.select("customer_id", "loyalty_tier", "valid_from", "valid_to", "is_current")


def clean_up_tables(spark: SparkSession, tables: dict[str, tuple[Callable[[], DataFrame], Sequence[str]]]) -> DataFrame:
    """Remove superseded data of stored tables; one row per table with its rows before and after.

    ``tables`` gives for each name how to read the table and the folders that it is stored in.
    """
    rows = []
    for name, (read, folders) in tables.items():
        before = read().count()
        removed = sum(remove_superseded(spark, folder) for folder in folders)
        rows.append((name, before, read().count(), removed))
    return spark.createDataFrame(rows, "table_name string, row_count_before long, row_count_after long, files_removed long")


def _checked_build_sql() -> str:
    """The steps of a build that stops at the first failing layer, for DuckDB."""
    from merchlake.plans.checks import DECLARED_CHECKS, duck_check_failures, duck_fact_ctes

    cf = " UNION ALL ".join(
        f"SELECT {i} AS idx, '{ck.layer}' AS layer, CAST({duck_check_failures(ck)} AS BIGINT) "
        f"AS failures" for i, ck in enumerate(DECLARED_CHECKS))
    ctes = (duck_fact_ctes() + f", cf AS MATERIALIZED ({cf}), gate AS MATERIALIZED ("
            "SELECT coalesce(bool_and(failures = 0) FILTER (WHERE layer = 'raw'), true) AS raw_ok,"
            " coalesce(bool_and(failures = 0) FILTER (WHERE layer = 'staging'), true) AS stg_ok"
            " FROM cf)")
    rows = []
    step = 0

    def add(layer, step_type, obj, column, check, status_sql, count_sql, source="gate"):
        nonlocal step
        step += 1
        col = "NULL" if column is None else f"'{column}'"
        chk = "NULL" if check is None else f"'{check}'"
        rows.append(f"SELECT {step} AS step, '{layer}' AS layer, '{step_type}' AS step_type, "
                    f"'{obj}' AS object_name, CAST({col} AS VARCHAR) AS column_name, "
                    f"CAST({chk} AS VARCHAR) AS check_name, {status_sql} AS status, "
                    f"CAST({count_sql} AS BIGINT) AS row_count FROM {source}")

    gates = {"raw": "true", "staging": "gate.raw_ok", "marts": "(gate.raw_ok AND gate.stg_ok)"}
    for name in RAW_TABLES:
        add("raw", "load", name, None, None, "'success'", f"(SELECT count(*) FROM {name})")
    for layer, objects in (("raw", []),
                           ("staging", [("view", v, r) for r, v in STAGED_NAMES.items()]),
                           ("marts", [("table", f, f) for f in FACT_NAMES])):
        g = gates[layer]
        for step_type, obj, counted in objects:
            add(layer, step_type, obj, None, None,
                f"CASE WHEN {g} THEN 'success' ELSE 'skipped' END",
                f"CASE WHEN {g} THEN (SELECT count(*) FROM {counted}) END")
        for i, ck in enumerate(DECLARED_CHECKS):
            if ck.layer != layer:
                continue
            add(layer, "check", ck.table, ck.column, ck.kind,
                f"CASE WHEN NOT {g} THEN 'skipped' WHEN cf.failures = 0 THEN 'pass' "
                f"ELSE 'fail' END", f"CASE WHEN {g} THEN cf.failures END",
                source=f"gate JOIN cf ON cf.idx = {i}")
    return _with_staged("\nUNION ALL\n".join(rows), ctes=ctes)


CHECKED_BUILD_SQL = _checked_build_sql()
