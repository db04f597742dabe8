"""Market-basket reports: product pair affinity and frequent itemsets.

A basket is the set of distinct products of one kept order. Itemsets are mined
with Spark ML's parallel FP-growth, which shards conditional transactions by
item. Pairs are counted directly, combined before the shuffle: mining itemsets of
every size just to keep those of two products would be exponential for equal baskets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlake.operators.scalars import with_scalars
from merchlake.plans.staging import with_staged
from merchlake.session import shared_dir


def _stored_baskets(lines: DataFrame) -> DataFrame:
    """Baskets written once to the shared folder: FP-growth passes over them twice."""
    shared_dir(lines.sparkSession)
    return baskets(lines).checkpoint(eager=True)


def baskets(lines: DataFrame) -> DataFrame:
    """One row per kept order with at least one product: ``items`` sorted ascending."""
    return (lines.filter(F.col("product_id").isNotNull()).groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("items")))


def _mine(b: DataFrame, min_count_of) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets of ``b`` with at least ``min_count_of(n)`` baskets, and n."""
    n = b.count()
    if n == 0:
        empty = b.sparkSession.createDataFrame([], "items array<bigint>, freq bigint")
        return empty, empty
    min_count = min_count_of(n)
    # FP-growth keeps itemsets with freq >= ceil(minSupport * n); aim between counts.
    support = (min_count - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(b)
    return model.freqItemsets, n


def _pairs(b: DataFrame, large: int = 100) -> DataFrame:
    """Each pair of products of each basket, the smaller id first.

    Baskets of over ``large`` products are first cut into one row per product and its
    partners, and those rows are dealt to all tasks, so one huge basket fills no task.
    """
    pairs = b.filter(F.size("items") <= large).select(F.inline(F.expr(
        "flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), "
        "b -> struct(a AS product_a, b AS product_b))))")))
    split = (b.filter(F.size("items") > large)
             .select(F.posexplode("items").alias("_at", "product_a"), "items")
             .select("product_a", F.expr("slice(items, _at + 2, size(items))").alias("partners"))
             .repartition(F.xxhash64("product_a", F.size("partners")))
             .select("product_a", F.explode("partners").alias("product_b")))
    return pairs.unionByName(split)


def frequent_itemsets(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ceil(min_support x N) baskets."""
    import math
    b = _stored_baskets(lines)
    sets, _ = _mine(b, lambda n: max(1, math.ceil(min_support * n - 1e-9)))
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("itemset_size"),
                       F.col("freq").cast("bigint").alias("basket_count"))


def product_pair_affinity(lines: DataFrame, min_pair_orders: int = 5) -> DataFrame:
    """Pairs bought together in at least ``min_pair_orders`` baskets, with support,
    confidence both ways and lift."""
    b = _stored_baskets(lines)
    n = b.count()
    singles = (b.select(F.explode("items").alias("_p")).groupBy("_p").agg(F.count(F.lit(1)).alias("_f"))
               .filter(F.col("_f") >= min_pair_orders))
    pairs = (_pairs(b).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
             .filter(F.col("pair_orders") >= min_pair_orders))
    j = (pairs.join(singles.withColumnRenamed("_p", "product_a")
                    .withColumnRenamed("_f", "orders_a"), "product_a")
         .join(singles.withColumnRenamed("_p", "product_b")
               .withColumnRenamed("_f", "orders_b"), "product_b"))
    nn = b.sparkSession.range(1).select(F.lit(n).cast("double").alias("_n"))
    j = with_scalars(j, nn)
    support = F.col("pair_orders") / F.col("_n")
    return j.select(
        "product_a", "product_b", F.col("pair_orders").cast("bigint"),
        F.col("orders_a").cast("bigint"), F.col("orders_b").cast("bigint"),
        support.alias("support"),
        (F.col("pair_orders") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("pair_orders") / F.col("orders_b")).alias("confidence_b_a"),
        (support / ((F.col("orders_a") / F.col("_n")) * (F.col("orders_b") / F.col("_n"))))
        .alias("lift"))


# --- Pair affinity written for DuckDB over the landed tables (independent check) ---



PRODUCT_PAIR_AFFINITY_SQL = with_staged("""
SELECT a.product_id AS product_a, b.product_id AS product_b,
  CAST(count(*) AS BIGINT) AS pair_orders, CAST(ca.n AS BIGINT) AS orders_a,
  CAST(cb.n AS BIGINT) AS orders_b,
  count(*) / (SELECT count(*) FROM bk)::DOUBLE AS support,
  count(*) / ca.n::DOUBLE AS confidence_a_b, count(*) / cb.n::DOUBLE AS confidence_b_a,
  (count(*) / (SELECT count(*) FROM bk)::DOUBLE)
    / ((ca.n / (SELECT count(*) FROM bk)::DOUBLE) * (cb.n / (SELECT count(*) FROM bk)::DOUBLE))
    AS lift
FROM bi a JOIN bi b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(*) AS n FROM bi GROUP BY product_id) ca ON ca.product_id = a.product_id
JOIN (SELECT product_id, count(*) AS n FROM bi GROUP BY product_id) cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, ca.n, cb.n
HAVING count(*) >= 5
""", ctes="bi AS (SELECT DISTINCT order_id, product_id FROM kept_lines WHERE product_id IS NOT NULL), "
          "bk AS (SELECT DISTINCT order_id FROM bi)")
