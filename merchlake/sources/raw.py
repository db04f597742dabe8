"""Readers for the landed tables.

Landed tables are read under their declared schema. A missing table or column,
or a column of another type, fails the read before any job starts; extra
columns are dropped. ``loaded_at`` is delivered either with or without a time
zone and is normalised to a session-zone timestamp.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchlake.sources.schemas import RAW_COLUMNS, RAW_TABLES


class InputValidationError(ValueError):
    """A landed table or one of its declared columns is missing or mistyped."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual == declared


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared columns of ``name`` and project them.

    Raises InputValidationError naming the table and column on the first problem.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for col, declared in RAW_COLUMNS[name]:
        if col not in fields:
            raise InputValidationError(f"table {name}: declared column {col} is missing")
        if not _compatible(fields[col], declared):
            raise InputValidationError(
                f"table {name}: column {col} has type {fields[col].simpleString()}, "
                f"declared {declared.simpleString()}")
        c = F.col(col)
        out.append(c if fields[col] == declared else c.cast(declared).alias(col))
    return df.select(out)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


_SCHEMAS: dict[tuple, T.StructType] = {}


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of the Parquet data at ``path``, remembered while the data is unchanged.

    Inferring a schema reads file footers in a Spark job; repeated reads of the
    same unchanged table reuse the answer instead.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
        .getFileStatus(hpath)
    key = (path, status.getModificationTime(), status.getLen())
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return _SCHEMAS[key]


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table from ``folder/name.parquet`` under its declared schema."""
    path = table_path(folder, name)
    try:
        df = spark.read.schema(_stored_schema(spark, path)).parquet(path)
    except Exception as exc:
        raise InputValidationError(f"table {name}: cannot read {path}: {exc}") from exc
    return conform(df, name)


def read_raw_tables(spark: SparkSession, folder: str,
                    names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """The landed tables of ``folder`` by name, each validated."""
    return {name: read_raw(spark, folder, name) for name in names}


def load_seed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one header CSV as a raw table.

    Every field is read as text under an explicit schema (no inference pass) and
    a malformed record fails the read. Integer columns are then cast with ANSI
    casts, so a bad id raises instead of turning into NULL; empty fields are NULL.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType(), True)
                                for c, _ in RAW_COLUMNS[name]])
    df = (spark.read.option("header", True).option("mode", "FAILFAST")
          .option("enforceSchema", False).schema(text_schema).csv(path))
    return df.select([F.col(c).cast(t).alias(c) if not isinstance(t, T.StringType) else F.col(c)
                      for c, t in RAW_COLUMNS[name]])
