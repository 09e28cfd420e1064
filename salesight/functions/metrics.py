"""Arithmetic shared by the reports: percent change, rounding, straight-line steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import as_column

MONEY_PLACES = 2
PERCENT_PLACES = 6


def round_half_up(x: str | Column, places: int) -> Column:
    """Round half away from zero on the decimal text of the value (1.005 -> 1.01)."""
    return F.round(as_column(x), places)


def percent_change(treated: str | Column, baseline: str | Column) -> Column:
    """``(treated / baseline - 1) * 100``; NULL when the baseline is 0 or NULL."""
    return (F.try_divide(as_column(treated), as_column(baseline)) - F.lit(1.0)) * F.lit(100.0)


def linear_step(latest: str | Column, previous: str | Column) -> Column:
    """Next point of the straight line through two consecutive observations."""
    latest_c = as_column(latest)
    return latest_c - as_column(previous) + latest_c
