"""Groups of products that customers buy together.

Products are linked by the orders that hold both. Starting alone, each product joins the
neighbouring group that raises the modularity most: the share of links inside groups beyond what
products as popular would have by chance. Once nobody gains by moving, each group becomes one
node and the search goes on between groups, until no merger pays.

All products decide at once, and moves that pay one by one can do harm together: two products
could swap groups for ever, or many crowd into one. So in each pass half of the groups only lose
products and the others only gain them, and a product moves only if that still pays after all who
go before it. The modularity then rises with every move, and the search ends. Every pass is a few
joins and sums over the links, which stay distributed; only whether a product wants to move
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlake.operators.merge import remove_superseded, write_version
from merchlake.session import fresh_folder

WHOLE = "decimal(19,0)"


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back.

    The next pass then plans with the true size of the table. A checkpoint would keep the size
    estimated from all passes before it, a number whose digits multiply with every pass.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, path))


def _harmless(turn: int) -> Column:
    """Whether a node that wants to move from group ``own`` to ``target`` does so in this turn.

    Those before it make its new group larger and its old one smaller, which both lower its ``rise``.
    """
    def loses(group: str) -> Column:
        return F.pmod(F.xxhash64(group, F.lit(turn)), F.lit(2)) == 0

    ready = F.col("wants") & loses("own") & ~loses("target")

    def before(group: str) -> Column:
        # Nodes that stay are dealt out one by one: a large group fills no task.
        queue = Window.partitionBy(ready, F.when(ready, F.col(group)).otherwise(F.col("node")))
        return F.coalesce(F.sum("degree").over(queue.orderBy(F.desc("rise"), "node").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    return ready & (F.col("rise") > F.col("degree").cast(WHOLE) * (before("own") + before("target")).cast(WHOLE))


def _regroup(links: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """The group of each node once no node gains by moving, and whether any moved.

    ``links`` holds (a, b, weight) in both directions. Each pass is stored below ``path``.
    """
    degrees = _stored(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")), f"{path}/degrees")
    total = F.lit(degrees.agg(F.sum("degree")).first()[0] or 0).cast(WHOLE)
    others = links.filter("a <> b")
    groups = degrees.select("node", "degree", F.col("node").alias("group"), F.lit(True).alias("wants"))
    turn = 0
    while True:
        sizes = groups.groupBy("group").agg(F.sum("degree").alias("size"))
        near = (others.join(groups.select(F.col("node").alias("b"), "group"), "b").select(F.col("a").alias("node"), "group", "weight")
                .unionByName(groups.select("node", "group", F.lit(0).cast("long").alias("weight")))
                .groupBy("node", "group").agg(F.sum("weight").alias("shared")).join(sizes, "group"))
        here = F.col("group") == F.col("own")
        without = F.col("size") - F.when(here, F.col("degree")).otherwise(0)
        # Gain in modularity times a constant, in whole numbers, so that ties are exact.
        gain = F.col("shared").cast(WHOLE) * total - F.col("degree").cast(WHOLE) * without.cast(WHOLE)
        best = (near.join(groups.select("node", "degree", F.col("group").alias("own")), "node").withColumn("gain", gain)
                .groupBy("node", "degree", "own").agg(F.max(F.struct("gain", (-F.col("group")).alias("least"))).alias("best"),
                                                      F.max(F.when(here, F.col("gain"))).alias("stay")))
        rise = F.col("best.gain") - F.col("stay")
        asked = best.select("node", "degree", "own", (-F.col("best.least")).alias("target"), rise.alias("rise"), (rise > 0).alias("wants"))
        groups = _stored(asked.select("node", "degree", F.when(_harmless(turn), F.col("target")).otherwise(F.col("own")).alias("group"),
                                      "wants"), f"{path}/groups")
        if groups.filter("wants").isEmpty():
            return groups.select("node", "group"), turn > 0
        turn += 1


def product_communities(pairs: DataFrame) -> DataFrame:
    """Community of each product in ``pairs`` (product_a, product_b, pair_orders).

    ``community_id`` is the smallest product of the community, ``community_size`` its number
    of products. Products without a chain of links between them are never in one community.
    """
    path = fresh_folder(pairs.sparkSession, "communities")
    one_way = _stored(pairs.select(F.col("product_a").alias("a"), F.col("product_b").alias("b"), F.col("pair_orders").alias("weight")), f"{path}/links")
    links = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    found = links.select(F.col("a").alias("product_id"), F.col("a").alias("node")).distinct()
    moved = True
    while moved:
        groups, moved = _regroup(links, path)
        found = _stored(found.join(groups, "node").select("product_id", F.col("group").alias("node")), f"{path}/found")
        links = _stored(links.join(groups.toDF("a", "group_a"), "a").join(groups.toDF("b", "group_b"), "b")
                        .groupBy(F.col("group_a").alias("a"), F.col("group_b").alias("b")).agg(F.sum("weight").alias("weight")), f"{path}/links")
        for table in ("degrees", "groups", "found", "links"):
            remove_superseded(pairs.sparkSession, f"{path}/{table}")
    named = found.groupBy("node").agg(F.min("product_id").alias("community_id"), F.count("*").alias("community_size"))
    return found.join(named, "node").select("product_id", "community_id", "community_size")
