"""Store-week totals: department sales summed per store and week text.

Every report starts here. The aggregation is algebraic, so Spark sums each input
split before the shuffle (partial aggregation): a store holding a large share of
all department rows costs one pre-summed row per store-week and split, not one
task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact_sums, parse_week_date


def weekly_totals(sales: DataFrame, key: str = "store", period: str = "date",
                  measure: str = "weekly_sales", flag: str = "is_holiday") -> DataFrame:
    """One row per (key, period text), NULL key and NULL period forming groups.

    Columns: key, period, ``total_sales`` (NULL sales skipped, NULL if all NULL),
    ``rows``, ``holiday_sales`` (the sum over rows whose flag is true) and
    ``holiday_rows``. Columns a caller does not use are pruned by the optimizer and
    never computed.
    """
    v = F.col(measure)
    is_flagged = F.col(flag) == F.lit(True)
    return sales.groupBy(key, period).agg(
        F.sum(v).alias("total_sales"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(is_flagged, v)).alias("holiday_sales"),
        F.count(F.when(is_flagged, F.lit(1))).alias("holiday_rows"),
    )


def exact_weekly_totals(sales: DataFrame) -> DataFrame:
    """Store-week totals with exact sums, for averages that are rounded to cents.

    Columns: store, date, ``total_sales``, ``holiday_sales`` and ``holiday_rows`` as in
    ``weekly_totals``; the exact sum in ``weekly_sales_near`` and ``weekly_sales_far``; and
    ``not_finite``, the amounts that are NaN or infinite, which no exact sum can hold.
    """
    v, is_flagged = F.col("weekly_sales"), F.col("is_holiday") == F.lit(True)
    return exact_sums(
        sales, ["store", "date"], ["weekly_sales"],
        total_sales=(F.sum(v), "sum"), holiday_sales=(F.sum(F.when(is_flagged, v)), "sum"),
        holiday_rows=(F.count(F.when(is_flagged, F.lit(1))), "sum"),
        not_finite=(F.count_if(F.isnan(v) | (F.abs(v) == float("inf"))), "sum")).drop("weekly_sales_count")


def store_weekly_totals(sales: DataFrame) -> DataFrame:
    """store, date, total_sales, rows."""
    return weekly_totals(sales).select("store", "date", "total_sales", "rows")


def holiday_weekly_totals(sales: DataFrame) -> DataFrame:
    """Per store and week, the sum of the department rows flagged as holiday."""
    return (sales.where(F.col("is_holiday") == F.lit(True))
            .groupBy("store", "date")
            .agg(F.sum("weekly_sales").alias("holiday_sales")))


def dated_weekly_totals(sales: DataFrame) -> DataFrame:
    """Weekly totals with a parsed ``week_date``; NULL store, date or total dropped."""
    return (weekly_totals(sales)
            .select("store", "date", parse_week_date("date").alias("week_date"), "total_sales")
            .where(F.col("store").isNotNull() & F.col("week_date").isNotNull()
                   & F.col("total_sales").isNotNull()))


def chain_weekly_totals(sales: DataFrame) -> DataFrame:
    """Chain-wide sales per parsed calendar week with the number of stores reporting.

    Two-level aggregation: first per (week, store) so that distinct stores come
    from a pre-summed set, then per week.
    """
    per_store = (sales.select(parse_week_date("date").alias("week_date"), "store", "weekly_sales")
                 .where(F.col("week_date").isNotNull())
                 .groupBy("week_date", "store")
                 .agg(F.sum("weekly_sales").alias("s"), F.count(F.lit(1)).alias("n")))
    return per_store.groupBy("week_date").agg(
        F.sum("s").alias("total_sales"),
        F.count("store").alias("stores"),
        F.sum("n").alias("rows"),
    )


STORE_WEEKLY_TOTALS_SQL = """
select store, date, sum(weekly_sales) as total_sales, count(*) as rows
from dept_weekly group by store, date
"""

HOLIDAY_WEEKLY_TOTALS_SQL = """
select store, date, sum(weekly_sales) as holiday_sales
from dept_weekly where is_holiday group by store, date
"""

CHAIN_WEEKLY_TOTALS_SQL = """
with d as (
  select case when regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              then try_strptime(date, '%d/%m/%Y')::date end as week_date,
         store, weekly_sales
  from dept_weekly)
select week_date, sum(weekly_sales) as total_sales, count(distinct store) as stores,
       count(*) as rows
from d where week_date is not null group by week_date
"""
