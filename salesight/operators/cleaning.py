"""Cleaning of the loaded sales: weeks, holiday flags, double loads and mistyped amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_week_date, restored_week, round_half_up
from ..functions.metrics import MONEY_PLACES
from .quality import SALES_COLUMNS

#: An amount so many times its department's median was keyed ``MISTYPED_FACTOR`` times too large.
MISTYPED_FROM, MISTYPED_FACTOR = 100, 1000


def set_aside_reason() -> Column:
    """Why no report can use a row with its restored week as the date ``week``, or NULL."""
    friday = F.coalesce(F.dayofweek("week") == 6, F.lit(False))
    finite = F.coalesce(F.abs("weekly_sales") < float("inf"), F.lit(False))
    return (F.when(F.col("store").isNull(), "no_store").when(~finite, "no_amount").when(~friday, "no_week"))


def judged_sales(sales: DataFrame) -> DataFrame:
    """Sales with restored week texts and the ``reason`` to set a row aside.

    Dates come out of a generator, so that filters stay above it and a text is read once.
    Only texts that don't name a Friday as they are need the other readings.
    """
    def read_once(rows: DataFrame, text: Column, name: str) -> DataFrame:
        return rows.select("*", F.inline_outer(F.array(F.struct(text.alias(name)))))

    read = read_once(sales.select(*SALES_COLUMNS), parse_week_date("date"), "day")
    right = F.coalesce(F.dayofweek("day") == 6, F.lit(False))
    read = read_once(read, F.when(~right, restored_week("date")), "restored")
    week = F.when(right, F.col("day")).otherwise(parse_week_date("restored"))
    return (read.withColumn("date", F.when(right, F.col("date")).otherwise(F.col("restored"))).withColumn("week", week)
            .withColumn("reason", set_aside_reason()).select(*SALES_COLUMNS, "reason"))


def cleaned_sales(sales: DataFrame) -> DataFrame:
    """Sales as the reports should read them, with ``keyed_sales``, the old value of corrected amounts.

    Every row of a week gets the holiday flag that most of its rows hold. Repeated rows are
    kept once. Amounts far above the median of their store and department are divided.
    """
    good = judged_sales(sales).where("reason is null").drop("reason")
    # One row per Friday, so few enough to send to every task.
    flags = good.groupBy("date").agg(F.count_if("is_holiday").alias("yes"), F.count_if(~F.col("is_holiday")).alias("no"))
    flag = F.when(F.col("yes") > F.col("no"), True).when(F.col("yes") < F.col("no"), False).otherwise(F.col("is_holiday"))
    # A department's rows are as many as its weeks. Rows without a department have no median and are dealt out.
    spread = F.when(F.col("dept").isNull(), F.xxhash64("date", "weekly_sales"))
    group = ("store", "dept", "spread")
    # Dealt out once: equal rows belong to the same group.
    once = (good.join(F.broadcast(flags), "date").withColumn("is_holiday", flag)
            .select(*SALES_COLUMNS, spread.alias("spread")).repartition(*group).distinct())
    median = F.when(F.col("dept").isNotNull(), F.median("weekly_sales").over(Window.partitionBy(*group)))
    mistyped = (F.col("median") > 0) & (F.col("weekly_sales") > MISTYPED_FROM * F.col("median"))
    return (once.withColumn("median", median).withColumn("keyed_sales", F.when(mistyped, F.col("weekly_sales")))
            .withColumn("weekly_sales", F.when(mistyped, round_half_up(F.col("weekly_sales") / MISTYPED_FACTOR, MONEY_PLACES))
                        .otherwise(F.col("weekly_sales")))
            .select("store", "dept", "date", "weekly_sales", "is_holiday", "keyed_sales"))


CLEANED_SALES_SQL = r"""
with t as (select *, trim(date, ' ') as d from dept_weekly),
r as (select *, case when regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(d, '%d/%m/%Y')::date end as a,
             case when regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(d, '%m/%d/%Y')::date end as b,
             case when regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(d, '%Y-%m-%d')::date end as c from t),
f as (select * exclude (date), strftime(case when isodow(a) = 5 then a when isodow(b) = 5 then b when isodow(c) = 5 then c end,
                                        '%d/%m/%Y') as date from r),
g as (select *, count(*) filter (where is_holiday) over (partition by date) as yes,
             count(*) filter (where not is_holiday) over (partition by date) as no
      from f where store is not null and isfinite(weekly_sales) and date is not null),
u as (select distinct store, dept, date, weekly_sales,
             case when yes > no then true when yes < no then false else is_holiday end as is_holiday from g),
m as (select *, case when dept is not null then median(weekly_sales) over (partition by store, dept) end as m from u)
select store, dept, date, case when m > 0 and weekly_sales > 100 * m
         then cast(round(cast(weekly_sales as decimal(18,2)) * cast(0.001 as decimal(4,3)), 2) as double)
         else weekly_sales end as weekly_sales, is_holiday
from m
"""
