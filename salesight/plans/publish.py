"""Publish the eleven report result sets as named tables.

The department table is scanned once: its store-week totals (plain and exact
sums, holiday sums) are written as a snapshot table. One join of these totals with the
covariates gives all covariate lifts, a second snapshot. The result sets come from the two,
so they describe the same moment of the data even if new sales land while the job runs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lift import (covariate_lifts, holiday_lift_from_weekly, one_covariate,
                              rounded_lift, summarize_change)
from ..operators.quality import table_counts
from ..operators.stores import extremes_of_averages, store_average_from_weekly
from ..operators.timeseries import next_week_from_weekly
from ..operators.weekly import exact_weekly_totals
from .warehouse import Change, Warehouse

REPORTS = (
    "store_average_sales", "store_extremes",
    "fuel_price_lift", "fuel_price_lift_summary",
    "temperature_lift", "temperature_lift_summary",
    "unemployment_lift", "unemployment_lift_summary",
    "holiday_lift", "holiday_lift_summary",
    "next_week_forecast",
)

WEEKLY_SNAPSHOT = "snapshot_store_weekly_totals"
LIFTS_SNAPSHOT = "snapshot_store_covariate_lifts"
COVARIATES = ("fuel_price", "temperature", "unemployment")
#: Result sets written at a time; each is small.
WRITERS = 4


def report_result_sets(weekly: DataFrame, lifts: DataFrame) -> dict[str, DataFrame]:
    """The eleven result sets from store-week totals and the stores' covariate lifts."""
    averages = store_average_from_weekly(weekly)
    out = {"store_average_sales": averages, "store_extremes": extremes_of_averages(averages)}
    raw = {x: one_covariate(lifts, x) for x in COVARIATES} | {"holiday": holiday_lift_from_weekly(weekly)}
    for name, lift in raw.items():
        out[f"{name}_lift"] = rounded_lift(lift)
        out[f"{name}_lift_summary"] = summarize_change(lift)
    out["next_week_forecast"] = next_week_from_weekly(weekly)
    return {name: out[name] for name in REPORTS}


def publish_reports(sales: DataFrame, features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write every result set as a table named after it; return result_set and
    row_count per table. A rerun replaces the tables, it never appends. One commit switches
    them all, so readers never see old and new reports side by side."""
    warehouse.update(lambda change: write_reports(sales, features, change))
    counts = table_counts({name: warehouse.read(name) for name in REPORTS})
    return counts.select(F.col("table_name").alias("result_set"), "row_count")


def write_reports(sales: DataFrame, features: DataFrame, change: Change) -> dict[str, DataFrame]:
    """Write the two snapshots and then, side by side, the result sets made from them; return these."""
    weekly = change.replace(WEEKLY_SNAPSHOT, exact_weekly_totals(sales))
    lifts = change.replace(LIFTS_SNAPSHOT, covariate_lifts(weekly, features, COVARIATES))
    with ThreadPoolExecutor(WRITERS) as pool:
        results = report_result_sets(weekly, lifts)
        return dict(zip(results, pool.map(lambda report: change.replace(*report), results.items())))
