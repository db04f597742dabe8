"""Helpers to compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

from merchlake.sources.schemas import RAW_TABLES


def duckdb_rows(sql: str, folder: str, tables=(*RAW_TABLES, "promotions", "product_costs")) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each landed table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_places)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), float_places)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _canon_decimal(x):
    if isinstance(x, str):
        try:
            d = decimal.Decimal(x)
            return format(d.normalize(), "f")
        except decimal.InvalidOperation:
            return x
    return x


def normalize_rows(rows, float_places: int = 6) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_canon_decimal(_norm(v, float_places)) for v in r)] += 1
    return out


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(df: DataFrame, sql: str, folder: str, float_places: int = 6,
            columns: list[str] | None = None) -> list[str]:
    """Differences between a Spark result and a DuckDB query, as readable lines.

    With ``columns``, only those columns of both results are compared.
    """
    if columns:
        df = df.select(*columns)
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    if columns:
        idx = [[c.lower() for c in d_cols].index(c.lower()) for c in columns]
        d_cols = [d_cols[i] for i in idx]
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    a, b = normalize_rows(s_rows, float_places), normalize_rows(d_rows, float_places)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}; "
                        f"only in spark {only_s}; only in duckdb {only_d}")
    return problems
