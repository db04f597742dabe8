"""Entry points: one function per report, taking a session and the folder of landed tables.

Each function reads the landed tables it needs from ``folder`` (one Parquet
table per name), applies the staging, version and report transforms of
``merchlake.plans`` and returns the result as a lazy DataFrame. Jobs that store
tables write below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from merchlake.operators.merge import write_version
from merchlake.operators.partitions import spread
from merchlake.plans import current as cur
from merchlake.plans import marts
from merchlake.plans.staging import stage
from merchlake.sources.raw import read_raw


def staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The staged form of landed table ``name``."""
    return stage(name, read_raw(spark, folder, name))


def current_orders_of(spark: SparkSession, folder: str) -> DataFrame:
    return cur.current_order_headers(spread(staged(spark, folder, "order_headers"), "order_id"))


def current_items_of(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines; a large table comes partitioned by order, as most reports join it."""
    lines = staged(spark, folder, "order_items")
    return spread(cur.current_order_items(spread(lines, "order_item_id")), "order_id", like=lines)


def current_customers_of(spark: SparkSession, folder: str) -> DataFrame:
    return cur.current_customers(spread(staged(spark, folder, "customers"), "customer_id"))


# --- staging -----------------------------------------------------------------

def stage_brands(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "brands")


def stage_stores(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "stores")


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "products")


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "customers")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "order_headers")


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "order_items")


def stage_returns(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "order_returns")


def stage_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder, "inventory")


# --- facts -------------------------------------------------------------------

def _sales_inputs(spark, folder):
    return (spread(staged(spark, folder, "order_items"), "order_id"), staged(spark, folder, "order_headers"),
            staged(spark, folder, "stores"), staged(spark, folder, "brands"))


def daily_sales_of(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_sales(*_sales_inputs(spark, folder))


def store_performance_of(spark: SparkSession, folder: str) -> DataFrame:
    return marts.store_performance(*_sales_inputs(spark, folder))


def inventory_availability_of(spark: SparkSession, folder: str) -> DataFrame:
    return marts.inventory_availability(
        staged(spark, folder, "inventory"), staged(spark, folder, "stores"),
        staged(spark, folder, "products"), staged(spark, folder, "brands"))


def product_return_rates_of(spark: SparkSession, folder: str) -> DataFrame:
    return marts.product_return_rates(
        spread(staged(spark, folder, "order_items"), "order_id"), staged(spark, folder, "order_headers"),
        staged(spark, folder, "order_returns"), staged(spark, folder, "products"),
        staged(spark, folder, "brands"))


def _stored_fact(spark: SparkSession, folder: str, name: str, fact: DataFrame) -> DataFrame:
    """Store ``fact`` in the folder's marts database, replacing the last build; read it back."""
    from merchlake.sources.catalog import ensure_database, publish_table, read_model
    database, location = _kept_database(spark, "marts", folder)
    ensure_database(spark, database, location)
    publish_table(fact, name, database, location)
    return read_model(spark, name, database)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily sales fact table, built anew."""
    return _stored_fact(spark, folder, "fct_daily_sales", daily_sales_of(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The stored store performance fact table, built anew."""
    return _stored_fact(spark, folder, "fct_store_performance", store_performance_of(spark, folder))


def inventory_availability(spark: SparkSession, folder: str) -> DataFrame:
    """The stored inventory availability fact table, built anew."""
    return _stored_fact(spark, folder, "fct_inventory_availability",
                        inventory_availability_of(spark, folder))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored return rate fact table, built anew."""
    return _stored_fact(spark, folder, "fct_return_rates", product_return_rates_of(spark, folder))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_reconciliation(daily_sales_of(spark, folder),
                                      store_performance_of(spark, folder),
                                      product_return_rates_of(spark, folder))


# --- current versions --------------------------------------------------------

def _stored_current(spark: SparkSession, folder: str, table: str, key: str,
                    batch_months: int | None = None) -> DataFrame:
    """Merge the landed rows into a stored current table.

    The landed folder is one delivery, merged as one batch unless
    ``batch_months`` splits it by load time; the result is the same either way.
    """
    from merchlake.plans import build
    from merchlake.session import kept_folder
    rows = staged(spark, folder, table)
    ends = build.load_time_batches(rows, months=batch_months)
    return build.maintain_current(spark, rows, key, kept_folder(spark, f"current_{table}", folder, table),
                                  ends)


def current_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored current order headers, merged batch by batch (latest loaded_at per order)."""
    return _stored_current(spark, folder, "order_headers", "order_id")


def current_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stored current order lines, merged batch by batch (latest loaded_at per line)."""
    return _stored_current(spark, folder, "order_items", "order_item_id")


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored current customers, merged batch by batch (latest loaded_at per customer)."""
    return _stored_current(spark, folder, "customers", "customer_id")


def customer_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored loyalty-tier history, maintained batch by batch from customer deliveries."""
    from merchlake.plans import build
    from merchlake.session import kept_folder
    rows = staged(spark, folder, "customers")
    return build.maintain_tier_history(spark, rows, kept_folder(spark, "tier_history", folder, "customers"),
                                       build.load_time_batches(rows))


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return cur.order_status_changes(staged(spark, folder, "order_headers"))


# --- checks and audits -------------------------------------------------------

def raw_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    from merchlake.sources.schemas import RAW_TABLES
    return {n: read_raw(spark, folder, n) for n in (names or RAW_TABLES)}


def model_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Landed, staged and fact tables of one build, keyed by model name.

    Checks that read the same fact inside one plan share its shuffles through
    Spark's exchange reuse, so nothing is cached here.
    """
    from merchlake.plans.staging import STAGED_NAMES
    raw = raw_tables(spark, folder)
    st = {name: stage(name, df) for name, df in raw.items()}
    models: dict[str, DataFrame] = dict(raw)
    models.update({STAGED_NAMES[n]: df for n, df in st.items()})
    models.update(fact_tables(st))
    return models


def stored_facts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four fact tables, built and stored once, so that checks only read them."""
    return {"fct_daily_sales": daily_sales(spark, folder), "fct_store_performance": store_performance(spark, folder),
            "fct_inventory_availability": inventory_availability(spark, folder),
            "fct_return_rates": product_return_rates(spark, folder)}


def fact_tables(st: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four facts from staged tables keyed by landed name."""
    st = st | {"order_items": spread(st["order_items"], "order_id")}
    return {
        "fct_daily_sales": marts.daily_sales(st["order_items"], st["order_headers"],
                                             st["stores"], st["brands"]),
        "fct_store_performance": marts.store_performance(st["order_items"],
                                                         st["order_headers"], st["stores"],
                                                         st["brands"]),
        "fct_inventory_availability": marts.inventory_availability(
            st["inventory"], st["stores"], st["products"], st["brands"]),
        "fct_return_rates": marts.product_return_rates(st["order_items"], st["order_headers"],
                                                       st["order_returns"], st["products"],
                                                       st["brands"]),
    }


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import checks
    return checks.not_null_violations(raw_tables(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import checks
    return checks.duplicate_key_report(raw_tables(spark, folder))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import checks
    return checks.orphan_key_report(raw_tables(spark, folder))


def accepted_values_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import checks
    return checks.accepted_values_report(raw_tables(spark, folder))


def negative_measure_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import checks
    return checks.negative_measure_report(model_tables(spark, folder) | stored_facts(spark, folder))


def check_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import checks
    return checks.check_report(model_tables(spark, folder) | stored_facts(spark, folder))


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.audit_primary_keys(raw_tables(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.audit_foreign_keys(raw_tables(spark, folder))


def audit_domains(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.audit_domains(raw_tables(spark, folder))


def audit_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.audit_order_lines(read_raw(spark, folder, "order_items"))


def audit_returns(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.audit_returns(read_raw(spark, folder, "order_returns"),
                                read_raw(spark, folder, "order_items"))


def audit_inventory(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.audit_inventory(read_raw(spark, folder, "inventory"))


def audit_brand_consistency(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.audit_brand_consistency(
        read_raw(spark, folder, "order_items"), read_raw(spark, folder, "order_headers"),
        read_raw(spark, folder, "stores"), read_raw(spark, folder, "products"))


def cast_audit(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import audits
    return audits.cast_audit(raw_tables(spark, folder))


def quarantine_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route raw lines to a clean and a quarantine table; return both, read back."""
    from merchlake.plans import audits, build
    from merchlake.session import kept_folder
    decisions = audits.quarantine_order_lines(read_raw(spark, folder, "order_items"),
                                              read_raw(spark, folder, "order_headers"),
                                              read_raw(spark, folder, "products"))
    return build.write_quarantine(decisions, kept_folder(spark, "order_line_quarantine", folder))


# --- customers ---------------------------------------------------------------

def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import customers
    return customers.customer_order_summary(current_orders_of(spark, folder),
                                            current_items_of(spark, folder),
                                            staged(spark, folder, "order_returns"))


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import customers
    return customers.customer_rfm_segments(customer_order_summary(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import customers
    return customers.customer_cohort_retention(current_orders_of(spark, folder))


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import customers
    return customers.duplicate_customer_emails(current_customers_of(spark, folder))


def customer_identity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer ids that probably belong to one person."""
    from merchlake.plans import identity
    return identity.customer_identity_links(current_customers_of(spark, folder))


def return_rate_by_loyalty_tier(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import customers
    return customers.return_rate_by_loyalty_tier(
        current_items_of(spark, folder), current_orders_of(spark, folder),
        staged(spark, folder, "order_returns"), current_customers_of(spark, folder))


# --- inventory ---------------------------------------------------------------

def kept_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans.sales import kept_lines
    return kept_lines(current_items_of(spark, folder), current_orders_of(spark, folder))


def latest_inventory_position(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import inventory
    return inventory.latest_inventory_position(staged(spark, folder, "inventory"))


def stockout_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import inventory
    return inventory.stockout_report(latest_inventory_position(spark, folder))


def inventory_snapshot_deltas(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import inventory
    return inventory.inventory_snapshot_deltas(staged(spark, folder, "inventory"))


def inventory_foreign_brand_stock(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import inventory
    return inventory.inventory_foreign_brand_stock(staged(spark, folder, "inventory"),
                                                   staged(spark, folder, "stores"),
                                                   staged(spark, folder, "products"))


def sell_through_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import inventory
    return inventory.sell_through_by_quarter(kept_lines_of(spark, folder),
                                             staged(spark, folder, "inventory"))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import inventory
    return inventory.unsold_products(staged(spark, folder, "products"),
                                     kept_lines_of(spark, folder),
                                     staged(spark, folder, "inventory"))


def stores_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import inventory
    return inventory.stores_without_sales(staged(spark, folder, "stores"),
                                          current_orders_of(spark, folder),
                                          current_items_of(spark, folder))


# --- sales lines and returns -------------------------------------------------

def markdown_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.markdown_report(kept_lines_of(spark, folder), staged(spark, folder, "products"))


def discount_depth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.discount_depth_by_category(kept_lines_of(spark, folder),
                                            staged(spark, folder, "products"))


def product_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.product_gross_margin(kept_lines_of(spark, folder),
                                      staged(spark, folder, "products"))


def channel_mix_by_store(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.channel_mix_by_store(kept_lines_of(spark, folder))


def top_products_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.top_products_by_brand(kept_lines_of(spark, folder),
                                       staged(spark, folder, "products"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.basket_size_distribution(current_orders_of(spark, folder),
                                          current_items_of(spark, folder))


def return_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.return_reason_breakdown(staged(spark, folder, "order_returns"),
                                         staged(spark, folder, "products"))


def return_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.return_lag_distribution(staged(spark, folder, "order_returns"),
                                         current_orders_of(spark, folder))


def over_returned_lines(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.over_returned_lines(staged(spark, folder, "order_returns"),
                                     current_items_of(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import sales
    return sales.late_arrival_report(staged(spark, folder, "order_headers"),
                                     staged(spark, folder, "order_items"),
                                     staged(spark, folder, "order_returns"))


# --- time series over current daily sales --------------------------------------

def current_daily_sales_of(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import timeseries
    return timeseries.current_daily_sales(current_items_of(spark, folder),
                                          current_orders_of(spark, folder),
                                          staged(spark, folder, "stores"),
                                          staged(spark, folder, "brands"))


def daily_sales_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import timeseries
    return timeseries.daily_sales_running_totals(current_daily_sales_of(spark, folder))


def daily_sales_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import timeseries
    return timeseries.daily_sales_moving_average(current_daily_sales_of(spark, folder))


def week_over_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import timeseries
    return timeseries.week_over_week_sales(current_daily_sales_of(spark, folder))


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import timeseries
    return timeseries.daily_sales_calendar(current_daily_sales_of(spark, folder))


def store_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import timeseries
    return timeseries.store_sales_anomalies(kept_lines_of(spark, folder))


def monthly_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import timeseries
    return timeseries.monthly_sales_rollup(kept_lines_of(spark, folder),
                                           staged(spark, folder, "stores"))


# --- sketches and samples ------------------------------------------------------

def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import approx
    return approx.approx_distinct_customers_daily(current_orders_of(spark, folder),
                                                  staged(spark, folder, "stores"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import approx
    return approx.approx_order_value_quantiles(current_orders_of(spark, folder),
                                               current_items_of(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import approx
    return approx.heavy_hitter_products(kept_lines_of(spark, folder))


def stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import approx
    return approx.stratified_order_sample(current_orders_of(spark, folder))


# --- market baskets --------------------------------------------------------------

def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import baskets
    return baskets.product_pair_affinity(kept_lines_of(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import baskets
    return baskets.frequent_itemsets(kept_lines_of(spark, folder))


# --- whole builds, publishing and incremental maintenance ----------------------

def _kept_database(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    """Name and location of the database that ``job`` replaces on every run over ``folder``."""
    from merchlake.session import kept_database, kept_folder
    return kept_database(job, folder), kept_folder(spark, job, folder)


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import build
    database, location = _kept_database(spark, "raw_build", folder)
    return build.load_raw_tables(spark, folder, database, location)


def publish_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import build
    database, location = _kept_database(spark, "staging_build", folder)
    build.load_raw_tables(spark, folder, database, location)
    return build.publish_staging_views(spark, database)


def checked_build(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import build
    database, location = _kept_database(spark, "checked_build", folder)
    return build.checked_build(spark, folder, database, location)


def publish_daily_sales_partitions(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import build
    from merchlake.session import kept_folder
    return build.publish_daily_sales_partitions(daily_sales_of(spark, folder),
                                                kept_folder(spark, "daily_sales_by_month", folder, "order_headers"))


def clean_up_stored_data(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored tables batch by batch, then remove all data that later batches replaced."""
    from merchlake.operators.merge import read_current, read_version
    from merchlake.plans import build
    from merchlake.session import fresh_folder
    root = fresh_folder(spark, "clean-up")
    tables = {}
    for table, key in (("order_headers", "order_id"), ("order_items", "order_item_id"), ("customers", "customer_id")):
        rows, path = staged(spark, folder, table), f"{root}/{table}"
        build.maintain_current(spark, rows, key, path, build.load_time_batches(rows))
        tables[f"current_{table}"] = partial(read_current, spark, path), [path, f"{path}/progress"]
    customers, path = staged(spark, folder, "customers"), f"{root}/tiers"
    build.maintain_tier_history(spark, customers, path, build.load_time_batches(customers))
    tables["customer_tier_history"] = partial(read_current, spark, f"{path}/history"), [
        f"{path}/{part}" for part in ("history", "deliveries")]
    items, orders, stores, brands = _sales_inputs(spark, folder)
    path = f"{root}/incremental"
    build.incremental_daily_sales(spark, orders, items, stores, brands, path, build.monthly_batch_ends(orders, items, months=12))
    tables["incremental_daily_sales"] = partial(read_version, spark, f"{path}/daily_sales"), [
        f"{path}/{part}" for part in ("daily_sales", "current_orders", "current_items", "progress")]
    path = f"{root}/daily_sales"
    for _ in range(2):
        write_version(daily_sales_of(spark, folder), path)
    tables["daily_sales"] = partial(read_version, spark, path), [path]
    return build.clean_up_tables(spark, tables)


def incremental_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import build
    from merchlake.session import kept_folder
    orders = staged(spark, folder, "order_headers")
    items = staged(spark, folder, "order_items")
    ends = build.monthly_batch_ends(orders, items, months=12)
    return build.incremental_daily_sales(spark, orders, items, staged(spark, folder, "stores"),
                                         staged(spark, folder, "brands"),
                                         kept_folder(spark, "incremental_daily_sales", folder, "order_items"), ends)


def stream_order_items_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.session import kept_folder
    from merchlake.streaming import ingest
    state = kept_folder(spark, "line_ingest", folder, "order_items")
    ingest.run_line_ingest(spark, ingest.line_stream(spark, folder), state)
    ingest.publish_ingest_outputs(spark, state)
    return ingest.current_clean_lines(spark, state)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.session import kept_folder
    from merchlake.streaming import daily, ingest
    state = kept_folder(spark, "stream_daily_sales", folder, "order_items")
    daily.run_stream_daily_sales(spark, ingest.line_stream(spark, folder),
                                 current_orders_of(spark, folder),
                                 staged(spark, folder, "stores"), staged(spark, folder, "brands"),
                                 state)
    return daily.stream_daily_table(spark, state)


def distinct_buyers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per brand in every month, quarter and year, from stored daily summaries."""
    from merchlake.plans import buyers
    from merchlake.session import kept_folder
    path = kept_folder(spark, "daily_buyers", folder)
    buyers.store_daily_buyers(current_orders_of(spark, folder), staged(spark, folder, "stores"), path)
    return buyers.distinct_buyers(buyers.daily_buyers(spark, path), *map(buyers.calendar_period, ("month", "quarter", "year")))


def catalogue_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that are the same or nearly so."""
    from merchlake.plans import catalogue
    return catalogue.catalogue_near_duplicates(staged(spark, folder, "products"))


def return_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sold lines not yet returned, by category and days since the order."""
    from merchlake.plans import movements
    return movements.return_survival_curves(current_items_of(spark, folder), current_orders_of(spark, folder),
                                            staged(spark, folder, "order_returns"), staged(spark, folder, "products"))


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks from which a store's share of all sales stayed on another level."""
    from merchlake.plans import movements
    return movements.sales_level_shifts(current_items_of(spark, folder), current_orders_of(spark, folder))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Response of units sold to price in each product category."""
    from merchlake.plans import movements
    return movements.price_elasticity(current_items_of(spark, folder), current_orders_of(spark, folder),
                                      staged(spark, folder, "products"))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of products that customers buy together."""
    from merchlake.plans import communities
    return communities.product_communities(product_pair_affinity(spark, folder))


def comparable_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales growth per brand, for stores open in both years."""
    from merchlake.plans import trading
    return trading.comparable_store_sales(current_items_of(spark, folder), current_orders_of(spark, folder),
                                          staged(spark, folder, "stores"))


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock count against what the last count, sales and returns lead one to expect."""
    from merchlake.plans import trading
    return trading.stock_reconciliation(staged(spark, folder, "inventory"), current_items_of(spark, folder),
                                        current_orders_of(spark, folder), staged(spark, folder, "order_returns"))


def margin_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each quarter's change in gross margin by price, unit cost and volume.

    Sales lines without a known cost are stored apart, below ``spark.checkpoint.dir``.
    """
    from merchlake.plans import trading
    from merchlake.session import kept_folder
    lines = trading.margin_lines(current_items_of(spark, folder), current_orders_of(spark, folder),
                                 staged(spark, folder, "products"))
    costs = trading.valid_costs(spark.read.parquet(f"{folder}/product_costs.parquet"))
    write_version(trading.lines_without_cost(lines, costs), kept_folder(spark, "lines_without_cost", folder))
    return trading.margin_change_drivers(lines, costs)


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Extra units sold under each promotion."""
    from merchlake.plans import trading
    return trading.promotion_uplift(spark.read.parquet(f"{folder}/promotions.parquet"), current_items_of(spark, folder),
                                    current_orders_of(spark, folder), staged(spark, folder, "products"))


def delivery_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts in which each store's order feed delivered its rows."""
    from merchlake.plans import movements
    return movements.delivery_sessions(read_raw(spark, folder, "order_headers"))


def order_line_stream_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their headers while both arrive as streams."""
    from merchlake.session import kept_folder
    from merchlake.streaming import ingest, order_feeds
    return order_feeds.matched_lines(order_feeds.join_order_lines(
        ingest.line_stream(spark, folder, "order_headers"), ingest.line_stream(spark, folder),
        kept_folder(spark, f"order_line_stream_join-{order_feeds.BLOCK}", folder, "order_items")))


def orders_without_lines_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that still had no lines two days after their header arrived."""
    from merchlake.session import kept_folder
    from merchlake.streaming import ingest, order_feeds
    return order_feeds.orders_without_lines(
        ingest.line_stream(spark, folder, "order_headers"), ingest.line_stream(spark, folder),
        kept_folder(spark, f"orders_without_lines_alert-{order_feeds.BLOCK}", folder, "order_items"))


# --- models ----------------------------------------------------------------------

def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the return-risk classifier (with its held-out AUC)."""
    from merchlake.learning import models
    _, predictions, _ = models.return_risk_model(
        kept_lines_of(spark, folder), current_orders_of(spark, folder),
        staged(spark, folder, "order_returns"), staged(spark, folder, "products"),
        staged(spark, folder, "stores"),
        cur.customer_tier_history(staged(spark, folder, "customers")))
    return predictions


def customer_segments_clustering(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.learning import models
    feats = models.customer_features(current_items_of(spark, folder),
                                     current_orders_of(spark, folder),
                                     staged(spark, folder, "order_returns"))
    return models.customer_segments(feats)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.learning import models
    return models.product_recommendations(kept_lines_of(spark, folder),
                                          staged(spark, folder, "products"))


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.learning import models
    return models.weekly_demand_forecast(models.weekly_sales(kept_lines_of(spark, folder)),
                                         latest_inventory_position(spark, folder))


def inventory_weeks_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks of stock cover per store and product from latest stock and the demand forecast."""
    from merchlake.learning import models
    from merchlake.plans import inventory
    forecast = models.weekly_demand_forecast(models.weekly_sales(kept_lines_of(spark, folder)))
    return inventory.inventory_weeks_of_cover(latest_inventory_position(spark, folder), forecast)


# --- reports across builds, lines and people ---------------------------------------

def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import customers
    return customers.customer_lifetime_value(customer_order_summary(spark, folder))


def return_fraud_signals(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import customers
    return customers.return_fraud_signals(current_orders_of(spark, folder), staged(spark, folder, "order_returns"),
                                          customer_order_summary(spark, folder))


def sales_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored line-level fact table, built anew."""
    from merchlake.plans import line_facts
    facts = line_facts.sales_line_facts(
        current_items_of(spark, folder), current_orders_of(spark, folder),
        *(staged(spark, folder, name) for name in ("stores", "products", "customers", "order_returns")))
    return _stored_fact(spark, folder, "fct_sales_lines", facts)


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import transfers
    targets = transfers.stock_targets(current_items_of(spark, folder), current_orders_of(spark, folder))
    return transfers.stock_transfer_plan(latest_inventory_position(spark, folder),
                                         staged(spark, folder, "stores"), targets)


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    from merchlake.plans import profiling
    return profiling.profile_tables(raw_tables(spark, folder))


def custom_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """The declared retail checks, with the failing rows of each kept in a table."""
    from merchlake.plans import custom_checks
    from merchlake.plans.staging import STAGED_NAMES
    from merchlake.session import kept_folder
    tables = {view: staged(spark, folder, name) for name, view in STAGED_NAMES.items()}
    tables |= {"current_orders": current_orders_of(spark, folder), "current_lines": current_items_of(spark, folder)}
    return custom_checks.run_checks(spark, tables, kept_folder(spark, "custom_checks", folder))


def compare_builds(spark: SparkSession, folder: str, baseline_before: str = "2024-12-01 00:00:00") -> DataFrame:
    """The facts of all landed rows against those of rows loaded before ``baseline_before``."""
    from pyspark.sql import functions as F
    from merchlake.plans import build_comparison
    from merchlake.sources.schemas import RAW_TABLES
    now = {name: staged(spark, folder, name) for name in RAW_TABLES}
    then = now | {name: now[name].filter(F.col("loaded_at") < F.lit(baseline_before).cast("timestamp"))
                  for name in ("order_headers", "order_items", "order_returns")}
    return build_comparison.compare_builds(
        spark, fact_tables(then), fact_tables(now),
        (_kept_database(spark, "baseline_build", folder), _kept_database(spark, "candidate_build", folder)))


def masked_development_copy(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Customers of a stored copy of all raw tables in which ``secret`` replaced personal data."""
    from merchlake.plans import masking
    database, location = _kept_database(spark, "development_copy", folder)
    return masking.masked_copy(spark, raw_tables(spark, folder), secret, database, location)
