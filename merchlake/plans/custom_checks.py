"""Data checks that users declare themselves.

A check names a table, perhaps a column, and a rule. A rule is a function from the tables
and the check to the failing rows; users pass their own beside ``RULES``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.operators.merge import write_version


@dataclass(frozen=True)
class Check:
    name: str
    table: str
    rule: str
    column: str | None = None


Rule = Callable[[Mapping[str, DataFrame], Check], DataFrame]


def non_negative(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    return tables[check.table].filter(F.col(check.column) < 0)


def cost_above_price(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    return tables[check.table].filter("unit_cost > unit_price")


def returned_before_ordered(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    orders = tables["current_orders"].select("order_id", "order_date")
    return tables[check.table].join(orders, "order_id").filter("return_date < order_date")


def returned_other_product(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    lines = tables["current_lines"].select("order_item_id", F.col("product_id").alias("sold_product_id"))
    return tables[check.table].join(lines, "order_item_id").filter("product_id <> sold_product_id")


RULES: dict[str, Rule] = {rule.__name__: rule for rule in (
    non_negative, cost_above_price, returned_before_ordered, returned_other_product)}

RETAIL_CHECKS = (
    Check("non_negative", "stg_order_items", "non_negative", "discount_amount"),
    Check("non_negative", "stg_order_items", "non_negative", "gross_amount"),
    Check("cost_above_price", "stg_products", "cost_above_price"),
    Check("returned_before_ordered", "stg_returns", "returned_before_ordered"),
    Check("returned_other_product", "stg_returns", "returned_other_product"),
)


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], location: str,
               checks: tuple[Check, ...] = RETAIL_CHECKS, rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """Keep the failing rows of every check below ``location`` and report their number.

    ``rules`` adds to the built-in ones. Unknown rules, tables and columns, and checks
    declared twice, are refused before any check runs.
    """
    known = RULES | dict(rules or {})
    for check in checks:
        if check.rule not in known:
            raise ValueError(f"check {check.name}: unknown rule {check.rule}")
        if check.table not in tables:
            raise ValueError(f"check {check.name}: unknown table {check.table}")
        if check.column is not None and check.column not in tables[check.table].columns:
            raise ValueError(f"check {check.name}: {check.table} has no column {check.column}")
    if len({(check.name, check.table, check.column) for check in checks}) < len(checks):
        raise ValueError("a check is declared twice")
    failing = [known[check.rule](tables, check) for check in checks]

    def report(check: Check, rows: DataFrame) -> DataFrame:
        kept = write_version(rows, f"{location}/{check.name}.{check.table}.{check.column or ''}")
        return spark.read.schema(rows.schema).parquet(kept).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(check.name).alias("check_name"), F.lit(check.table).alias("table_name"),
            F.lit(check.column).cast("string").alias("column_name"), "failures",
            F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))

    return reduce(DataFrame.unionByName, map(report, checks, failing))
