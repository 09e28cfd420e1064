"""Week-ordered store series: latest weeks, rolling and period-over-period views,
gaps in the history, carried-forward covariates and next-week forecasts.

Every window here is partitioned by store over store-week totals (one row per
store and week text), never over department rows, so a window partition is
bounded by the length of the history however many departments a store has.
Top-k windows (``row_number() <= k``) run as ``WindowGroupLimit``, which keeps
only k rows per store on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import linear_step, parse_week_date, percent_change, round_half_up
from ..functions.metrics import MONEY_PLACES
from .weekly import weekly_totals

FORECAST_METHODS = ("straight_line", "moving_average", "exponential_smoothing", "seasonal_naive")


def dated_weekly_totals(sales: DataFrame, keep_null_totals: bool = True) -> DataFrame:
    """store, date, week_date, total_sales for non-NULL store and parseable week."""
    dated = (weekly_totals(sales)
             .where(F.col("store").isNotNull())
             .select("store", "date", parse_week_date("date").alias("week_date"), "total_sales")
             .where(F.col("week_date").isNotNull()))
    if not keep_null_totals:
        dated = dated.where(F.col("total_sales").isNotNull())
    return dated


def latest_two_weeks(sales: DataFrame) -> DataFrame:
    """Each store's two most recent store-week totals, recency 1 newest.

    Unparseable week texts sort after every real date, then by text.
    """
    return latest_two_from_weekly(weekly_totals(sales))


def latest_two_from_weekly(weekly: DataFrame) -> DataFrame:
    weekly = (weekly.where(F.col("store").isNotNull())
              .select("store", "date", parse_week_date("date").alias("week_date"), "total_sales"))
    order = Window.partitionBy("store").orderBy(F.desc_nulls_last("week_date"),
                                                F.asc_nulls_last("date"))
    return (weekly.withColumn("recency", F.row_number().over(order).cast("int"))
            .where(F.col("recency") <= 2)
            .select("store", "recency", "date", "week_date", "total_sales"))


def next_week_forecast(sales: DataFrame) -> DataFrame:
    """Straight line through each store's two latest observed weeks.

    Gaps between the two weeks are ignored; a store with one week is omitted.
    """
    return next_week_from_weekly(weekly_totals(sales))


def next_week_from_weekly(weekly: DataFrame) -> DataFrame:
    latest = latest_two_from_weekly(weekly)
    this = F.col("recency") == 1
    last = F.col("recency") == 2
    pivoted = latest.groupBy("store").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.max(F.when(this, F.col("total_sales"))).alias("this_total"),
        F.max(F.when(this, F.col("week_date"))).alias("this_week"),
        F.max(F.when(last, F.col("total_sales"))).alias("last_total"),
        F.max(F.when(last, F.col("week_date"))).alias("last_week"),
    )
    return pivoted.where(F.col("weeks") >= 2).select(
        "store",
        round_half_up("last_total", MONEY_PLACES).alias("last_week_sales"),
        "last_week",
        round_half_up("this_total", MONEY_PLACES).alias("this_week_sales"),
        "this_week",
        round_half_up(linear_step("this_total", "last_total"), MONEY_PLACES).alias("next_week_sales"),
    )


def _day_number(d: str):
    return F.datediff(F.col(d), F.lit("1970-01-01").cast("date"))


def rolling_four_week_average(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean of the store's totals over the trailing ``weeks`` calendar weeks.

    A calendar (range) window: missing weeks shrink it instead of counting as 0.
    """
    dated = dated_weekly_totals(sales)
    frame = (Window.partitionBy("store").orderBy(_day_number("week_date"))
             .rangeBetween(-7 * (weeks - 1), 0))
    return dated.select(
        "store", "week_date", "total_sales",
        F.count("total_sales").over(frame).cast("int").alias("window_weeks"),
        F.avg("total_sales").over(frame).alias("rolling_avg"),
    )


def week_over_week_change(sales: DataFrame) -> DataFrame:
    """Change of each store-week total against the store's previous observed week."""
    dated = dated_weekly_totals(sales)
    order = Window.partitionBy("store").orderBy("week_date")
    prev_total = F.lag("total_sales").over(order)
    prev_week = F.lag("week_date").over(order)
    with_prev = dated.select("store", "week_date", "total_sales",
                             prev_week.alias("prev_week"), prev_total.alias("prev_total"))
    return with_prev.select(
        "store", "week_date", "total_sales", "prev_week",
        F.datediff("week_date", "prev_week").cast("int").alias("gap_days"),
        (F.col("total_sales") - F.col("prev_total")).alias("change"),
        percent_change("total_sales", "prev_total").alias("change_pct"),
    )


def store_year_over_year(sales: DataFrame) -> DataFrame:
    """Per store and calendar year: total sales, weeks, prior year and growth."""
    dated = (sales.select("store", parse_week_date("date").alias("week_date"), "weekly_sales")
             .where(F.col("store").isNotNull() & F.col("week_date").isNotNull()))
    per_week = dated.groupBy("store", "week_date").agg(F.sum("weekly_sales").alias("s"))
    per_year = (per_week.groupBy("store", F.year("week_date").alias("year"))
                .agg(F.count(F.lit(1)).alias("weeks"), F.sum("s").alias("total_sales")))
    order = Window.partitionBy("store").orderBy("year")
    prev_year = F.lag("year").over(order)
    prior = F.when(prev_year == F.col("year") - 1, F.lag("total_sales").over(order))
    return per_year.select(
        "store", F.col("year").cast("int").alias("year"), "weeks", "total_sales",
        prior.alias("prior_total"),
    ).withColumn("growth_pct", percent_change("total_sales", "prior_total"))


def comparable_store_growth(sales: DataFrame) -> DataFrame:
    """Chain-wide growth on the week 364 days earlier, over the stores with sales in both.

    Each total counts once as its own week's and once as the earlier side of the week a
    year later, so the two sides meet in a grouping and need no join.
    """
    sides = dated_weekly_totals(sales, keep_null_totals=False).select("store", F.inline(F.array(
        F.struct("week_date", F.col("total_sales").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(F.date_add("week_date", 364).alias("week_date"), F.lit(None).cast("double").alias("now"),
                 F.col("total_sales").alias("before")))))
    both = (sides.groupBy("store", "week_date").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
            .where(F.col("now").isNotNull() & F.col("before").isNotNull()))
    return both.groupBy("week_date").agg(
        F.count(F.lit(1)).alias("comparable_stores"), F.sum("now").alias("total_sales"),
        F.sum("before").alias("prior_sales")).withColumn("growth_pct", percent_change("total_sales", "prior_sales"))


def missing_weeks(sales: DataFrame) -> DataFrame:
    """Weeks on the 7-day grid from each store's first to last week with no row.

    The expected grid is generated per store from its own bounds (one row per
    expected week), then anti-joined with the weeks it has.
    """
    weeks = (sales.select("store", parse_week_date("date").alias("week_date"))
             .where(F.col("store").isNotNull() & F.col("week_date").isNotNull())
             .distinct())
    bounds = weeks.groupBy("store").agg(F.min("week_date").alias("first"),
                                        F.max("week_date").alias("last"))
    expected = bounds.select(
        "store",
        F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_date"))
    return expected.join(weeks, ["store", "week_date"], "left_anti")


def moving_average_forecast(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Next week's sales as the mean of each store's ``weeks`` latest totals."""
    dated = dated_weekly_totals(sales, keep_null_totals=False)
    order = Window.partitionBy("store").orderBy(F.desc("week_date"))
    latest = dated.withColumn("k", F.row_number().over(order)).where(F.col("k") <= weeks)
    return latest.groupBy("store").agg(
        F.count(F.lit(1)).cast("int").alias("weeks_used"),
        F.date_add(F.max("week_date"), 7).alias("forecast_week"),
        F.avg("total_sales").alias("forecast_sales"),
    )


def seasonal_naive_forecast(sales: DataFrame, season_weeks: int = 52) -> DataFrame:
    """Next week's sales copied from the same week one season earlier."""
    dated = dated_weekly_totals(sales, keep_null_totals=False)
    nxt = dated.groupBy("store").agg(F.date_add(F.max("week_date"), 7).alias("forecast_week"))
    lookup = nxt.select("store", "forecast_week",
                        F.date_sub("forecast_week", 7 * season_weeks).alias("week_date"))
    return (lookup.join(dated.select("store", "week_date", "total_sales"),
                        ["store", "week_date"], "left")
            .select("store", "forecast_week", F.col("total_sales").alias("forecast_sales")))


def exponential_smoothing_forecast(sales: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Simple exponential smoothing of each store's totals in week order.

    With x_1..x_n oldest first, level_n = sum_k alpha(1-alpha)^k x_(n-k) plus
    (1-alpha)^n x_1, the closed form of the recursion level_1 = x_1,
    level_t = alpha x_t + (1 - alpha) level_(t-1). It is an aggregation over
    ranked rows, so no per-store Python loop is needed.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    dated = dated_weekly_totals(sales, keep_null_totals=False)
    order = Window.partitionBy("store").orderBy(F.desc("week_date"))
    ranked = dated.withColumn("k", F.row_number().over(order) - 1)
    damp = F.lit(1.0 - alpha)
    agg = ranked.groupBy("store").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.max("week_date").alias("last_week"),
        F.sum(F.lit(alpha) * F.pow(damp, F.col("k")) * F.col("total_sales")).alias("s"),
        F.max_by("total_sales", "k").alias("first_total"),
    )
    return agg.select(
        "store", "weeks", F.date_add("last_week", 7).alias("forecast_week"),
        (F.col("s") + F.pow(damp, F.col("weeks")) * F.col("first_total")).alias("forecast_sales"),
    )


def forecast_backtest(sales: DataFrame, alpha: float = 0.3) -> DataFrame:
    """How well each method would have forecast the store's past weeks, four rows a store.

    Every week with the week before and the same week a year before is forecast from the
    weeks before it alone. ``mean_error`` above 0 means that a method forecasts too much;
    ``method_rank`` 1 has the least mean absolute error.

    A store's totals meet once, in one array; what follows needs no further shuffle.
    """
    def next_level(state: Column, week: Column) -> Column:
        level = F.coalesce(alpha * week["total_sales"] + (1 - alpha) * F.element_at(state, -1), week["total_sales"])
        return F.concat(state, F.array(level))

    history = (dated_weekly_totals(sales, keep_null_totals=False).groupBy("store")
               .agg(F.sort_array(F.collect_list(F.struct("week_date", "total_sales"))).alias("weeks")))
    # The first level stands before the first week, where there is none yet.
    levels = F.aggregate("weeks", F.array(F.lit(None).cast("double")), next_level)
    weeks = history.select("store", F.posexplode("weeks").alias("i", "week"), levels.alias("levels")).select(
        "store", "week.*", F.get("levels", F.col("i")).alias("exponential_smoothing"))
    order = Window.partitionBy("store").orderBy("week_date")
    year_before = Window.partitionBy("store").orderBy(_day_number("week_date")).rangeBetween(-364, -364)
    forecasts = weeks.select(
        "store", "week_date", "total_sales", "exponential_smoothing",
        F.lag("week_date").over(order).alias("latest_week"),
        (2 * F.lag("total_sales").over(order) - F.lag("total_sales", 2).over(order)).alias("straight_line"),
        F.avg("total_sales").over(order.rowsBetween(-4, -1)).alias("moving_average"),
        F.max("total_sales").over(year_before).alias("seasonal_naive"))
    tested = forecasts.where((F.datediff("week_date", "latest_week") == 7) & F.col("seasonal_naive").isNotNull())
    errors = {method: F.col(method) - F.col("total_sales") for method in FORECAST_METHODS}
    per_store = tested.groupBy("store").agg(F.count(F.lit(1)).alias("test_weeks"), *[
        F.struct(F.lit(method).alias("method"), F.avg(F.abs(error)).alias("mean_abs_error"),
                 F.avg(error).alias("mean_error")).alias(method) for method, error in errors.items()])
    rows = per_store.select("store", "test_weeks", F.inline(F.array(*FORECAST_METHODS)))
    rank = F.rank().over(Window.partitionBy("store").orderBy("mean_abs_error")).cast("int")
    return rows.select("store", "method", "test_weeks", "mean_abs_error", "mean_error", rank.alias("method_rank"))


def forward_filled_features(features: DataFrame, columns: tuple[str, ...] = ("cpi", "unemployment")) -> DataFrame:
    """Feature rows with NULL ``columns`` carried forward from the store's latest
    earlier week that has a value (the largest value if that week has several).

    The carry is computed on one row per store and week (the per-week maximum),
    then joined back to the feature rows, which keep their repeats.
    """
    rows = (features.select("store", parse_week_date("date").alias("week_date"), "temperature",
                            "fuel_price", "cpi", "unemployment", "is_holiday")
            .where(F.col("store").isNotNull() & F.col("week_date").isNotNull()))
    per_week = rows.groupBy("store", "week_date").agg(*[F.max(c).alias(f"wk_{c}") for c in columns])
    earlier = (Window.partitionBy("store").orderBy("week_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_week.select("store", "week_date", *[
        F.last(f"wk_{c}", ignorenulls=True).over(earlier).alias(f"prev_{c}") for c in columns])
    filled = rows.join(carried, ["store", "week_date"])
    out = []
    for c in ("temperature", "fuel_price", "cpi", "unemployment", "is_holiday"):
        out.append(F.coalesce(F.col(c), F.col(f"prev_{c}")).alias(c) if c in columns else F.col(c))
    return filled.select("store", "week_date", *out)


def sale_date_parse(sales: DataFrame) -> DataFrame:
    """Each distinct non-NULL week text, its strict day-first date, and row count."""
    return (sales.where(F.col("date").isNotNull())
            .groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
            .select("date", parse_week_date("date").alias("parsed"), "rows"))


_PARSE = ("case when regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
          "then try_strptime({c}, '%d/%m/%Y')::date end")


def parsed_sql(c: str) -> str:
    """DuckDB spelling of the strict day-first parse, for reference SQL."""
    return _PARSE.format(c=c)


_WEEKLY_DATED = f"""
w as (select store, date, {parsed_sql('date')} as week_date, sum(weekly_sales) as t
      from dept_weekly group by store, date)
"""

LATEST_TWO_WEEKS_SQL = f"""
with {_WEEKLY_DATED},
r as (select store, date, week_date, t,
             row_number() over (partition by store order by week_date desc nulls last,
                                date asc nulls last) as rn
      from w where store is not null)
select store, cast(rn as integer) as recency, date, week_date, t as total_sales
from r where rn <= 2
"""

NEXT_WEEK_FORECAST_SQL = f"""
with {_WEEKLY_DATED}
select store, round(lead(t) over newest, 2) as last_week_sales, lead(week_date) over newest as last_week,
       round(t, 2) as this_week_sales, week_date as this_week,
       round(2 * t - lead(t) over newest, 2) as next_week_sales
from w where store is not null
window newest as (partition by store order by week_date desc nulls last, date asc nulls last)
qualify row_number() over newest = 1 and count(*) over (partition by store) > 1
"""

ROLLING_FOUR_WEEK_AVERAGE_SQL = f"""
with {_WEEKLY_DATED},
d as (select store, week_date, t from w where store is not null and week_date is not null)
select a.store, a.week_date, a.t as total_sales,
       cast(count(b.t) as integer) as window_weeks, avg(b.t) as rolling_avg
from d a left join d b on a.store = b.store
     and b.week_date between a.week_date - interval 21 days and a.week_date
group by a.store, a.week_date, a.t
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
with {_WEEKLY_DATED},
d as (select store, week_date, t,
             lag(week_date) over (partition by store order by week_date) as prev_week,
             lag(t) over (partition by store order by week_date) as prev_t
      from w where store is not null and week_date is not null)
select store, week_date, t as total_sales, prev_week,
       cast(date_diff('day', prev_week, week_date) as integer) as gap_days,
       t - prev_t as change, (t / nullif(prev_t, 0) - 1) * 100 as change_pct
from d
"""

STORE_YEAR_OVER_YEAR_SQL = f"""
with d as (select store, {parsed_sql('date')} as week_date, weekly_sales from dept_weekly),
y as (select store, cast(year(week_date) as integer) as year,
             count(distinct week_date) as weeks, sum(weekly_sales) as total_sales
      from d where store is not null and week_date is not null group by store, year(week_date))
select c.store, c.year, c.weeks, c.total_sales, p.total_sales as prior_total,
       (c.total_sales / nullif(p.total_sales, 0) - 1) * 100 as growth_pct
from y c left join y p on c.store = p.store and p.year = c.year - 1
"""

MISSING_WEEKS_SQL = f"""
with d as (select distinct store, {parsed_sql('date')} as week_date from dept_weekly),
k as (select * from d where store is not null and week_date is not null),
b as (select store, min(week_date) as f, max(week_date) as l from k group by store),
e as (select store, cast(unnest(generate_series(f, l, interval 7 days)) as date) as week_date from b)
select store, week_date from e
where not exists (select 1 from k where k.store = e.store and k.week_date = e.week_date)
"""

MOVING_AVERAGE_FORECAST_SQL = f"""
with {_WEEKLY_DATED},
r as (select store, week_date, t,
             row_number() over (partition by store order by week_date desc) as rn
      from w where store is not null and week_date is not null and t is not null)
select store, cast(count(*) as integer) as weeks_used,
       cast(max(week_date) + interval 7 days as date) as forecast_week, avg(t) as forecast_sales
from r where rn <= 4 group by store
"""

SEASONAL_NAIVE_FORECAST_SQL = f"""
with {_WEEKLY_DATED},
d as (select store, week_date, t from w
      where store is not null and week_date is not null and t is not null),
m as (select store, cast(max(week_date) + interval 7 days as date) as forecast_week
      from d group by store)
select m.store, m.forecast_week, d.t as forecast_sales
from m left join d on d.store = m.store
     and d.week_date = cast(m.forecast_week - interval 364 days as date)
"""

FORWARD_FILLED_FEATURES_SQL = f"""
with r as (select store, {parsed_sql('date')} as week_date, temperature, fuel_price, cpi,
                  unemployment, is_holiday from store_features),
k as (select * from r where store is not null and week_date is not null),
pc as (select store, week_date, max(cpi) as v from k where cpi is not null
       group by store, week_date),
pu as (select store, week_date, max(unemployment) as v from k where unemployment is not null
       group by store, week_date)
select k.store, k.week_date, k.temperature, k.fuel_price,
       coalesce(k.cpi, (select v from pc where pc.store = k.store and pc.week_date < k.week_date
                        order by pc.week_date desc limit 1)) as cpi,
       coalesce(k.unemployment, (select v from pu where pu.store = k.store
                                 and pu.week_date < k.week_date
                                 order by pu.week_date desc limit 1)) as unemployment,
       k.is_holiday
from k
"""

SALE_DATE_PARSE_SQL = f"""
select date, {parsed_sql('date')} as parsed, count(*) as rows
from dept_weekly where date is not null group by date
"""

COMPARABLE_STORE_GROWTH_SQL = f"""
with {_WEEKLY_DATED},
k as (select store, week_date, t from w where store is not null and week_date is not null and t is not null)
select a.week_date, count(*) as comparable_stores, sum(a.t) as total_sales, sum(b.t) as prior_sales,
       (sum(a.t) / nullif(sum(b.t), 0) - 1) * 100 as growth_pct
from k a join k b on b.store = a.store and b.week_date = a.week_date - 364
group by a.week_date
"""

FORECAST_BACKTEST_SQL = f"""
with {_WEEKLY_DATED},
k as (select store, week_date, t, row_number() over (partition by store order by week_date) as n
      from w where store is not null and week_date is not null and t is not null),
f as (select a.store, a.t, unnest([
          {{'method': 'straight_line', 'x': 2 * max(b.t) filter (where b.n = a.n - 1) - max(b.t) filter (where b.n = a.n - 2)}},
          {{'method': 'moving_average', 'x': avg(b.t) filter (where b.n >= a.n - 4)}},
          {{'method': 'exponential_smoothing', 'x': sum(b.t * case b.n when 1 then 1 else 0.3 end * pow(0.7, a.n - 1 - b.n))}},
          {{'method': 'seasonal_naive', 'x': max(b.t) filter (where b.week_date = a.week_date - 364)}}], recursive := true)
      from k a join k b on b.store = a.store and b.n < a.n
      group by a.store, a.week_date, a.t
      having max(b.week_date) = a.week_date - 7 and bool_or(b.week_date = a.week_date - 364)),
s as (select store, method, count(*) as test_weeks, avg(abs(x - t)) as mean_abs_error, avg(x - t) as mean_error
      from f group by store, method)
select *, cast(rank() over (partition by store order by mean_abs_error) as integer) as method_rank from s
"""
