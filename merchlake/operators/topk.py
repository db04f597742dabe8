"""Exact top-k per group without gathering a whole group into one task.

Rows are first ranked within (group, salt bucket) sub-groups, keeping at most
``k`` per sub-group; the global top-k of a group is always among those, so the
final ranking per group sees at most ``k * buckets`` rows however large or
skewed the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_col: str | None = None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k by ``order`` within each group (a total order gives exact ranks)."""
    group_cols = list(group_cols)
    if salt_col:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
        w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        df = (salted.withColumn("_r1", F.row_number().over(w1))
              .filter(F.col("_r1") <= k).drop("_r1", "_salt"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_name) <= k))
