"""Column expressions: strict text parsing and exact decimal arithmetic."""

from merchlake.functions.parsing import (is_blank, money_parse_fails, date_parse_fails,
                                         parse_iso_date, parse_money)
from merchlake.functions.arith import exact_ratio, decimal_sum

__all__ = ["is_blank", "money_parse_fails", "date_parse_fails", "parse_iso_date",
           "parse_money", "exact_ratio", "decimal_sum"]
