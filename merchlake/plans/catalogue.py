"""Products entered twice: catalogue names that are the same or nearly so.

Comparing every name with every other one is out of the question for a large catalogue. Names
that share most of their three-letter parts also share most of their minimum hashes, so only
names that agree in a whole band of these are compared, and then exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlake.operators.partitions import spread

#: 25 bands of 5 minimum hashes: names with a similarity of 0.7 meet in a band in 99 of 100 cases.
BANDS, ROWS = 25, 5
SIMILAR = 0.7
#: Names of one partition: hashing and comparing a name takes far longer than reading it.
TASK_NAMES = 1_000


def _parts(name: str) -> F.Column:
    """The distinct three-letter parts of a name; a shorter name is its own only part."""
    return F.expr(f"array_distinct(transform(sequence(1, greatest(char_length({name}) - 2, 1)), i -> substring({name}, i, 3)))")


def catalogue_near_duplicates(products: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Pairs of product names with a similarity of at least ``similar``, and repeated names.

    Case, white space at the ends and the amount of white space don't matter; accents do.
    The similarity of two names is the share of their three-letter parts that both have. A
    name carried by several products is paired with itself. ``product_count`` counts the
    products that carry either name. Products without a name are left out.
    """
    plain = F.trim(F.regexp_replace(F.lower("product_name"), r"(?U)\s+", " "))
    named = spread(products.select(plain.alias("name")).filter("name IS NOT NULL"), "name", rows=TASK_NAMES, like=products)
    names = named.groupBy("name").agg(F.count("*").alias("products"))
    hashes = F.transform(_parts("name"), lambda part: F.xxhash64(part))
    # As the argument of a function, the hashes are computed once for a name, not once for each minimum.
    buckets = F.transform(F.array(hashes), lambda known: F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.hash(
        F.transform(F.sequence(F.lit(0), F.lit(ROWS - 1)), lambda row: F.array_min(
            F.transform(known, lambda h: F.xxhash64(h, band * ROWS + row)))))))[0]
    banded = names.withColumns({"buckets": buckets, "parts": _parts("name")})
    # Spark checks an exploded array for values while it still reads the products; numbers spare it the hashing there.
    keys = spread(banded.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).withColumn(
        "bucket", F.col("buckets")[F.col("band")]), "band", "bucket", rows=TASK_NAMES, like=products)
    # Two names can meet in many bands. Only the first one compares them, so no pairs have to be
    # collected to find repeats: there can be far more pairs than names.
    first = F.expr("array_position(zip_with(a.buckets, b.buckets, (x, y) -> x = y), true) = a.band + 1")
    same_bucket = F.expr("a.band = b.band AND a.bucket = b.bucket AND a.name < b.name")
    shared = F.size(F.array_intersect("a.parts", "b.parts"))
    near = keys.alias("a").join(keys.alias("b"), same_bucket).filter(first).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
        (shared / (F.size("a.parts") + F.size("b.parts") - shared)).alias("similarity"),
        (F.col("a.products") + F.col("b.products")).alias("product_count")).filter(F.col("similarity") >= similar)
    return near.unionByName(names.filter("products > 1").select(
        F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity"),
        F.col("products").alias("product_count")))
