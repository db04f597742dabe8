"""Resolve re-delivered rows to their current version.

Landed tables receive corrections as new rows with a later ``loaded_at``; the
current version of a key is the row with the greatest ``loaded_at``, and rows
sharing key and ``loaded_at`` are identical copies.

The greatest ``loaded_at`` per key is a partial aggregation that reads just two
columns. The rows holding it are picked with a join on the key, whose strategy is
left to Spark: it can spill and split hot keys. Identical copies collapse in a
distinct that reuses the join's partitioning. When ties may differ, a single
``max_by`` aggregation picks one of them instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_at",
              earliest: bool = False, identical_ties: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col`` (smallest with
    ``earliest``). Keys and ``order_col`` are expected to be non-NULL.

    With ``identical_ties`` (rows sharing key and ``order_col`` are copies) the
    hash plan is used; otherwise any one of the tied rows is returned.
    """
    keys = list(keys)
    if identical_ties:
        pick = F.min if earliest else F.max
        marks = df.groupBy(*keys).agg(pick(order_col).alias("_pick"))
        # As an inequality, it leaves the join on the keys alone, and the marks where they are.
        picked = F.col(order_col) <= F.col("_pick") if earliest else F.col(order_col) >= F.col("_pick")
        chosen = df.join(marks, keys).filter(picked).drop("_pick")
        return chosen.distinct().select(*df.columns)
    pick_by = F.min_by if earliest else F.max_by
    others = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(pick_by(F.struct(*others), F.col(order_col)).alias("_latest")))
    return picked.select(*keys, "_latest.*").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats collapsed to one row."""
    return df.distinct()
