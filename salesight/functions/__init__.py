"""Column expressions: strict parsing, week dates, report arithmetic, record typing."""

from .dates import DAY_FIRST_PATTERN, format_week_date, parse_week_date, restored_week
from .exact import exact_mean, exact_sums, exact_total, exceeds_mean
from .metrics import linear_step, percent_change, round_half_up
from .parsing import (null_if_missing, parse_boolean, parse_double, parse_int,
                      parse_long)

__all__ = [
    "DAY_FIRST_PATTERN", "exact_mean", "exact_sums", "exact_total", "exceeds_mean", "format_week_date", "linear_step", "null_if_missing",
    "parse_boolean", "parse_double", "parse_int", "parse_long", "parse_week_date",
    "percent_change", "round_half_up",
     "restored_week",
]
