"""Attach one aggregated value to every row of a table.

The value comes from a one-row aggregate, joined through a broadcast on a
constant key: the small side is a single row by construction, and the large side
is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` (an ungrouped aggregate) appended."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))
