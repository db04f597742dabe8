"""What promoting a candidate build would change in the fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.sources.catalog import ensure_database, publish_table, read_model

#: Columns that identify a row of each fact table.
FACT_KEYS = {
    "fct_daily_sales": ("order_date", "brand_id", "brand_name", "channel"),
    "fct_store_performance": ("store_id", "store_name", "store_type", "brand_id", "brand_name"),
    "fct_inventory_availability": ("inventory_id",),
    "fct_return_rates": ("product_id",),
}
#: Name of each fact table in reports.
MART_NAMES = {
    "fct_daily_sales": "daily_sales", "fct_store_performance": "store_performance",
    "fct_inventory_availability": "inventory_availability", "fct_return_rates": "product_return_rates",
}


def match_rows(baseline: DataFrame, candidate: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of both builds side by side, as structs; exact copies count once, NULL keys match."""
    old = baseline.distinct().select(F.struct("*").alias("baseline"))
    new = candidate.select(*baseline.columns).distinct().select(F.struct("*").alias("candidate"))
    same = reduce(lambda a, b: a & b, (F.col(f"baseline.{k}").eqNullSafe(F.col(f"candidate.{k}")) for k in keys))
    change = (F.when(F.col("baseline").isNull(), "added").when(F.col("candidate").isNull(), "removed")
              .when(F.col("baseline").eqNullSafe(F.col("candidate")), "equal").otherwise("changed"))
    return old.join(new, same, "full").withColumn("change", change)


def compare_builds(spark: SparkSession, baseline: dict[str, DataFrame], candidate: dict[str, DataFrame],
                   databases: tuple[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """Store both builds' facts, each in its own database, and count how their rows differ.

    ``databases`` holds name and location for the baseline and the candidate. Every differing
    row is kept with its values in both builds, in the candidate's ``<fact>_changes`` tables.
    """
    for (database, location), facts in zip(databases, (baseline, candidate), strict=True):
        ensure_database(spark, database, location)
        for name in FACT_KEYS:
            publish_table(facts[name], name, database, location)
    reports = []
    for name, keys in FACT_KEYS.items():
        matched = match_rows(*(read_model(spark, name, database) for database, _ in databases), keys)
        publish_table(matched.filter("change <> 'equal'"), f"{name}_changes", *databases[1])
        money = F.lit(None)
        if "net_sales" in baseline[name].columns:
            money = (F.coalesce(F.sum("candidate.net_sales"), F.lit(0))
                     - F.coalesce(F.sum("baseline.net_sales"), F.lit(0)))
        reports.append(matched.agg(
            F.count("baseline").alias("baseline_rows"), F.count("candidate").alias("candidate_rows"),
            *(F.count_if(F.col("change") == kind).alias(f"rows_{kind}") for kind in ("added", "removed", "changed", "equal")),
            money.cast("decimal(38,2)").alias("net_sales_change"))
            .select(F.lit(MART_NAMES[name]).alias("mart_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
