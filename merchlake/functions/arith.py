"""Exact decimal ratios and sums.

Spark divides integers as doubles, and a decimal quotient keeps as few as six
places once precision runs out; rounding that quotient again can then move a
value across a half-way point (0.09954999... would become 0.0996). Ratios here
are rounded exactly, half away from zero, with integer arithmetic on the
unscaled values: round(a / b, k) = sign * floor((2|a|10^k + |b|) / 2|b|) / 10^k.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands may carry at most this many fraction digits.
_OPERAND_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column) -> Column:
    """The operand times 10^6 as an integral decimal(38,0)."""
    return (c.cast(f"decimal(38,{_OPERAND_SCALE})") * F.lit(10 ** _OPERAND_SCALE)) \
        .cast("decimal(38,0)")


def exact_ratio(num: Column | str, den: Column | str, places: int,
                result_type: str = "decimal(28,4)", num_type: str | None = None,
                den_type: str | None = None) -> Column:
    """``round(num / den, places)``, halves away from zero, exact; NULL when ``den`` is 0
    or NULL or ``num`` is NULL.

    Operands are integers or decimals with at most six fraction digits;
    ``num_type``/``den_type`` are accepted for readability of call sites.
    """
    n, d = _col(num), _col(den)
    if num_type:
        n = n.cast(num_type)
    if den_type:
        d = d.cast(den_type)
    a, b = _unscaled(n), _unscaled(d)
    abs_a, abs_b = F.abs(a), F.abs(b)
    q = F.call_function("div", abs_a * F.lit(2 * 10 ** places) + abs_b, abs_b * F.lit(2))
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -q).otherwise(q).cast("decimal(38,0)")
    unit = F.lit(Decimal(1).scaleb(-places))
    value = (signed * unit).cast(result_type)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), value)


def decimal_sum(c: Column | str, result_type: str = "decimal(28,2)") -> Column:
    """Sum of a money column, NULLs skipped, NULL when all are NULL."""
    return F.sum(_col(c)).cast(result_type)
