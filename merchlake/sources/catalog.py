"""Table and view sinks of one build, and reading a stored model back by name.

A build writes into one database (the target schema). Tables are external
Parquet tables below the database folder. A build writes a new version of each
and then points the table to it, so a stopped build leaves the previous one; staging views are stored SQL over the raw tables and hold no rows.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from merchlake.operators.merge import write_version


#: Databases created by this process: the only ones it may drop.
_created: set[str] = set()


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists."""
    if not spark.catalog.databaseExists(database):
        _created.add(database.strip().lower())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def table_location(location: str, name: str) -> str:
    return os.path.join(location, name)


def publish_table(df: DataFrame, name: str, database: str, location: str) -> None:
    """Store ``df`` as ``database.name``, replacing the previous build of that table."""
    spark, table = df.sparkSession, f"{database}.{name}"
    version = write_version(df, table_location(location, name))
    columns = df.schema.simpleString()
    if spark.catalog.tableExists(table) and spark.table(table).schema.simpleString() == columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=version, source="parquet", schema=df.schema)


def publish_view(spark: SparkSession, name: str, select_sql: str, database: str) -> None:
    """Define ``database.name`` as a stored view over ``select_sql``, replacing it."""
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {select_sql}")


def read_model(spark: SparkSession, name: str, database: str) -> DataFrame:
    """A stored raw table, staging view or fact table of ``database``."""
    return spark.table(f"{database}.{name}")


def drop_disposable_database(spark: SparkSession, database: str, prefix: str, protected: Collection[str]) -> None:
    """Drop a database made for a disposable build, with all its tables.

    Its name must start with ``prefix``, whatever the case, and not be one of ``protected``: the
    raw, development and production databases. This process must have created it. Anything
    else is an error and drops nothing.
    """
    name = database.strip().lower()
    if not prefix.strip() or not name.startswith(prefix.strip().lower()):
        raise ValueError(f"{database} is not a disposable database: its name doesn't start with {prefix!r}")
    if name in {kept.strip().lower() for kept in protected}:
        raise ValueError(f"{database} is protected")
    if name not in _created:
        raise ValueError(f"{database} was not created by this run")
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    _created.remove(name)
