"""Size-checked broadcast of dimension tables.

A side is broadcast only after its row count has been measured to be within a
bound; otherwise the join is left to Spark's shuffle joins, where adaptive
execution splits skewed partitions. Counting a dimension is one small job; it
turns an estimate into a proven bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor, in rows (a few tens of MB at most).
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``max_rows`` rows."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def parent_rows(models: dict, parents) -> dict:
    """Non-NULL key rows of each (table, column) in ``parents``, repeats included.

    Those of dimension tables are marked for broadcast where their count allows it: an anti
    join needs no distinct keys, and exactly the counted rows are sent.
    """
    from merchlake.sources.schemas import DIMENSIONS
    rows = {(table, column): models[table].select(column).filter(F.col(column).isNotNull())
            for table, column in parents}
    return rows | broadcast_all_if_small({key: frame for key, frame in rows.items() if key[0] in DIMENSIONS})


def broadcast_all_if_small(frames: dict, max_rows: int = DEFAULT_BROADCAST_ROWS) -> dict:
    """``broadcast_if_small`` for many DataFrames with a single counting job.

    The counts of all frames form one union, so the size proofs of all dimensions
    cost one small job instead of one each. Only pass tables known to be dimensions.
    """
    if not frames:
        return {}
    keys = list(frames)
    parts = None
    for i, k in enumerate(keys):
        part = frames[k].agg(F.count(F.lit(1)).alias("n")) \
            .select(F.lit(i).alias("i"), "n")
        parts = part if parts is None else parts.unionByName(part)
    sizes = {r["i"]: r["n"] for r in parts.collect()}
    return {k: (F.broadcast(frames[k]) if sizes[i] <= max_rows else frames[k])
            for i, k in enumerate(keys)}
