"""Column expressions shared by the operators and jobs."""

from civicstat.functions.numbers import format_locale, parse_decimal_comma, parse_integer
from civicstat.functions.stats import (exact_sum_to_cent, ols_intercept, ols_slope, pair_count,
                                       pearson, sum_or_zero)

__all__ = [
    "exact_sum_to_cent", "format_locale", "ols_intercept", "ols_slope", "pair_count",
    "parse_decimal_comma", "parse_integer", "pearson", "sum_or_zero",
]
