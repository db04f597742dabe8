"""Column profiles of the raw tables, as a basis for declaring checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """One row per column: missing, blank and distinct values, range and most frequent value.

    The table is read once. Each value is counted first, with a partial count before the
    shuffle, so frequent values make no hot task; the profile then reads one row per distinct
    value. Numbers and times are compared as numbers, text by code points.
    """
    kinds = {field.name: field.dataType for field in table.schema.fields}

    def cell(column: str, kind: T.DataType) -> F.Column:
        text = isinstance(kind, T.StringType)
        number = F.unix_micros(F.col(column).cast("timestamp")) if _is_time(kind) else F.col(column)
        return F.struct(F.lit(column).alias("column_name"),
                        (F.lit(None) if text else number).cast("bigint").alias("n"),
                        (F.col(column) if text else F.lit(None)).cast("string").alias("t"))

    values = (table.select(F.explode(F.array(*(cell(*item) for item in kinds.items()))).alias("cell"))
              .groupBy("cell.column_name", "cell.n", "cell.t").agg(F.count(F.lit(1)).alias("rows")))
    known = F.col("n").isNotNull() | F.col("t").isNotNull()
    value = F.when(known, F.struct("n", "t"))
    profile = values.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(~known, F.col("rows"))).alias("null_count"),
        F.sum(F.when(F.trim("t") == "", F.col("rows"))).alias("blank_count"), F.count_if(known).alias("distinct_count"),
        F.min(value).alias("least"), F.max(value).alias("greatest"),
        F.min(F.when(known, F.struct((-F.col("rows")).alias("r"), "n", "t"))).alias("top"))
    columns = table.sparkSession.createDataFrame(
        [(name, column, _is_time(kind)) for column, kind in kinds.items()],
        "table_name string, column_name string, is_time boolean")

    def text_of(cell_name: str) -> F.Column:
        number = F.col(f"{cell_name}.n")
        return F.coalesce(f"{cell_name}.t", F.when(F.col("is_time"), F.timestamp_micros(number).cast("string"))
                          .otherwise(number.cast("string")))

    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("row_count", "null_count", "blank_count", "distinct_count")]
    return columns.join(profile, "column_name", "left").select(
        "table_name", "column_name", *counts, text_of("least").alias("min_value"),
        text_of("greatest").alias("max_value"), text_of("top").alias("top_value"),
        F.coalesce(-F.col("top.r"), F.lit(0)).cast("bigint").alias("top_count"))


def _is_time(kind: T.DataType) -> bool:
    return isinstance(kind, (T.TimestampType, T.TimestampNTZType))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of all columns of all ``tables``."""
    return reduce(DataFrame.unionByName, (profile_table(name, table) for name, table in tables.items()))
