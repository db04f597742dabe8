"""Strict parsing of money and dates delivered as text.

Staging must never guess: ``24,95``, ``19.95USD`` or ``2024/03/01`` become NULL
and are reported by the cast audit, while empty text is simply missing. Each rule
is written once as a Spark SQL expression so the same text serves DataFrame code
and the stored staging views; all of it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional point with at most two digits.
MONEY_PATTERN = r"^-?[0-9]+(\\.[0-9]{0,2})?\\z"
# A date written yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def money_sql(name: str) -> str:
    """SQL turning text column ``name`` into decimal(10,2), NULL when not a plain amount."""
    return (f"CASE WHEN trim({name}) RLIKE '{MONEY_PATTERN}' "
            f"THEN try_cast(trim({name}) AS DECIMAL(10,2)) END")


def date_sql(name: str) -> str:
    """SQL turning text column ``name`` into a date, NULL unless a real yyyy-mm-dd date."""
    return (f"CASE WHEN trim({name}) RLIKE '{ISO_DATE_PATTERN}' "
            f"THEN try_cast(trim({name}) AS DATE) END")


def blank_sql(name: str) -> str:
    """SQL that is true when text column ``name`` is NULL or empty after trimming blanks."""
    return f"({name} IS NULL OR trim({name}) = '')"


def parse_money(name: str) -> Column:
    return F.expr(money_sql(name))


def parse_iso_date(name: str) -> Column:
    return F.expr(date_sql(name))


def is_blank(name: str) -> Column:
    return F.expr(blank_sql(name))


def money_parse_fails(name: str) -> Column:
    """True when non-empty text cannot become decimal(10,2)."""
    return ~is_blank(name) & parse_money(name).isNull()


def date_parse_fails(name: str) -> Column:
    """True when non-empty text is not a real yyyy-mm-dd date."""
    return ~is_blank(name) & parse_iso_date(name).isNull()


def parse_fails(name: str, target_type: str) -> Column:
    """Failure test for a text column and its staging target type."""
    return date_parse_fails(name) if target_type == "date" else money_parse_fails(name)
