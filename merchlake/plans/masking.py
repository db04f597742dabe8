"""Copies of the raw tables without personal data, for development.

Pseudonyms are keyed digests (HMAC-SHA256): without the secret, nobody can test a guessed
name or address. They are computed in a Python function because a key inside a Spark
expression would appear in plans and event logs.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.sources.catalog import ensure_database, publish_table, read_model

#: Columns of ``customers`` that name a person, and what stands around their pseudonyms.
PERSONAL = {"first_name": ("F-", ""), "last_name": ("L-", ""), "email": ("", "@masked.invalid")}


def pseudonyms(secret: str, column: str):
    """Function from a text column to its pseudonyms; NULL and blank text stay as they are.

    Equal values get equal pseudonyms. For ``email``, case and surrounding white space
    don't matter.
    """
    key, (before, after) = secret.encode(), PERSONAL[column]

    def mask(value: str | None) -> str | None:
        if value is None or not value.strip():
            return value
        plain = value.strip().casefold() if column == "email" else value
        return before + hmac.digest(key, f"{column}:{plain}".encode(), "sha256").hex()[:40] + after

    @F.pandas_udf("string")
    def masked(values: pd.Series) -> pd.Series:
        return values.map(mask, na_action="ignore")
    return masked


def masked_copy(spark: SparkSession, raw: dict[str, DataFrame], secret: str, database: str,
                location: str) -> DataFrame:
    """Store all raw tables in ``database`` with pseudonyms and no notes; return the customers."""
    if not secret or not secret.strip():
        raise ValueError("a secret is needed to replace personal data")
    ensure_database(spark, database, location)
    for name, table in raw.items():
        if name == "customers":
            table = table.withColumns({column: pseudonyms(secret, column)(column) for column in PERSONAL})
        elif name == "order_returns":
            table = table.withColumn("return_note", F.lit(None).cast("string"))
        publish_table(table, name, database, location)
    return read_model(spark, "customers", database)
