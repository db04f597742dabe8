"""Connected components of a link table, without collecting any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps


def connected_components(links: DataFrame, steps: Steps) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two long columns, ``a`` and ``b``. Each turn first hangs all larger
    neighbours of a node below its smallest neighbour, then all smaller ones, until
    every component is a star around its smallest node; the number of turns grows with
    the logarithm of the longest chain. Returns ``node`` and ``component`` for every
    node that is not itself the smallest.
    """
    pairs = steps.store("links-0", links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    before, turn = _signature(pairs), 0
    while before[0]:
        turn += 1
        both = pairs.union(pairs.select("component", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        larger = (both.join(least, "node").filter("near > node")
                  .select(F.col("near").alias("node"), F.col("least").alias("component")).distinct())
        middle = steps.store(f"larger-{turn}", larger)
        least = middle.groupBy("node").agg(F.min("component").alias("least"))
        smaller = (middle.join(least, "node")
                   .select(F.explode(F.array(
                       F.struct("node", F.col("least").alias("component")),
                       F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("link"))
                   .select("link.*").filter("node <> component").distinct())
        pairs = steps.store(f"links-{turn}", smaller)
        steps.drop(f"larger-{turn}", f"links-{turn - 1}")
        after = _signature(pairs)
        if after == before:
            break
        before = after
    return pairs


def _signature(pairs: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    row = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))"),
                    F.expr("sum(cast(node - component AS decimal(38,0)))")).first()
    return tuple(row)
