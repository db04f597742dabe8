"""Parsing rules, exact ratios, global ranking and top-k against brute force."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from merchlake.functions.arith import exact_ratio
from merchlake.functions.parsing import (date_parse_fails, money_parse_fails, parse_iso_date,
                                         parse_money)
from merchlake.operators.ranking import global_row_number, ntile_of
from merchlake.operators.topk import top_k_per_group


def test_money_parsing(spark):
    cases = [("24.95", Decimal("24.95")), (" 24.95 ", Decimal("24.95")), ("-1.00", Decimal("-1.00")),
             ("7", Decimal("7.00")), ("7.5", Decimal("7.50")), ("24,95", None), ("N/A", None),
             ("19.95USD", None), ("1,995.00", None), ("abc", None), ("", None), ("-", None),
             ("1.999", None), ("123456789.00", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [(r[0], r[1], r[2]) for r in
           df.select("t", parse_money("t"), money_parse_fails("t")).collect()]
    for (text, value, fails), (_, expected) in zip(got, cases):
        assert value == expected, text
        assert fails == (expected is None and text is not None and text.strip() != ""), text


def test_date_parsing(spark):
    cases = [("2024-02-29", dt.date(2024, 2, 29)), ("2024-02-30", None), ("2023-13-01", None),
             ("2024/03/01", None), ("01/05/2024", None), (" 2024-06-30", dt.date(2024, 6, 30)),
             ("2024-6-30", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = df.select("t", parse_iso_date("t"), date_parse_fails("t")).collect()
    for r, (_, expected) in zip(got, cases):
        assert r[1] == expected, r[0]
        assert r[2] == (expected is None and r[0] is not None and r[0].strip() != "")


def _half_up(a: Decimal, b: Decimal, places: int) -> Decimal:
    return (a / b).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)),
                min_size=1, max_size=30))
def test_exact_ratio_matches_decimal_rounding(spark, pairs):
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(28,2), b decimal(28,2)")
    got = df.select(exact_ratio("a", "b", 4, "decimal(38,4)").alias("r")).collect()
    for (a, b), r in zip(rows, got):
        if b == 0:
            assert r["r"] is None
        else:
            import decimal
            with decimal.localcontext() as ctx:
                ctx.prec = 60
                assert r["r"] == _half_up(a, b, 4), (a, b)


def test_exact_ratio_near_half_way(spark):
    # 809 / 8126.57 = 0.0995499995..., which a six-place quotient would round up.
    df = spark.createDataFrame([(Decimal("809.00"), Decimal("8126.57"))], "a decimal(38,2), b decimal(38,2)")
    assert df.select(exact_ratio("a", "b", 4)).first()[0] == Decimal("0.0995")


def test_global_row_number_and_ntile(spark):
    values = [(i, (i * 37) % 11) for i in range(1, 203)]
    df = spark.createDataFrame(values, "id long, v long").repartition(7)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "rn", "n")
    ranked = ranked.withColumn("bucket", ntile_of(F.col("rn"), F.col("n"), 5))
    got = {r["id"]: (r["rn"], r["bucket"]) for r in ranked.collect()}
    expected_order = sorted(values, key=lambda t: (-t[1], t[0]))
    n = len(values)
    q, rem = divmod(n, 5)
    sizes = [q + 1 if i < rem else q for i in range(5)]
    bounds = []
    start = 1
    for b, size in enumerate(sizes, start=1):
        bounds += [b] * size
        start += size
    for pos, (i, _) in enumerate(expected_order, start=1):
        assert got[i] == (pos, bounds[pos - 1])


def test_top_k_per_group_matches_sort(spark):
    rows = [(g, i, (i * 7919) % 101) for g in range(3) for i in range(300)]
    df = spark.createDataFrame(rows, "g long, id long, v long")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 10, "r",
                          salt_col="id", buckets=8)
    got = sorted((r["g"], r["r"], r["id"]) for r in top.collect())
    expected = []
    for g in range(3):
        members = sorted([t for t in rows if t[0] == g], key=lambda t: (-t[2], t[1]))[:10]
        expected += [(g, k + 1, t[1]) for k, t in enumerate(members)]
    assert got == sorted(expected)
    assert math.isclose(len(got), 30)
