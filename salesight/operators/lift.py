"""Sales lift: how mean weekly sales move in weeks with high fuel price, high
temperature, high unemployment, high CPI, promotional markdowns or holidays.

A lift is ``(treated mean / baseline mean - 1) * 100`` per store, where both means
are over store-week totals. Each covariate report reads the sales once and the much
smaller features twice, for the stores' means and for the weeks. It joins per store-week
rows only: the department table is summed before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exact_sums, exact_total, exceeds_mean, percent_change, round_half_up
from ..functions.metrics import PERCENT_PLACES
from .weekly import weekly_totals

LIFT_COLUMNS = ("store", "percent_change")
SUMMARY_COLUMNS = ("max_change", "min_change", "average_change")


def weekly_totals_with_features(sales: DataFrame, features: DataFrame,
                                columns: tuple[str, ...] = ("temperature", "fuel_price", "cpi",
                                                            "unemployment", "is_holiday")) -> DataFrame:
    """Each store-week total paired with every feature row of the same store and
    identical week text (repeated feature rows repeat the week)."""
    totals = weekly_totals(sales).where(F.col("store").isNotNull() & F.col("date").isNotNull())
    feats = features.where(F.col("store").isNotNull() & F.col("date").isNotNull()) \
        .select("store", "date", *columns)
    return totals.select("store", "date", "total_sales").join(feats, ["store", "date"])


def covariate_lifts(weekly: DataFrame, features: DataFrame, covariates: tuple[str, ...]) -> DataFrame:
    """Per store and covariate ``x``: ``lift_x`` (unrounded) and ``rows_x``, its high joined rows.

    High are the rows whose covariate is strictly above the store mean, compared exactly.
    All covariates share one join of totals and features. The per-store means are one row
    per store, joined back to the feature rows; adaptive execution broadcasts them when
    measured small.
    """
    keyed = features.where(F.col("store").isNotNull())
    sums = exact_sums(keyed, ["store"], list(covariates))
    flagged = (keyed.where(F.col("date").isNotNull()).select("store", "date", *covariates).join(sums, "store")
               .select("store", "date", *[F.coalesce(exceeds_mean(x), F.lit(False)).alias(x) for x in covariates]))
    totals = (weekly.where(F.col("store").isNotNull() & F.col("date").isNotNull())
              .select("store", "date", "total_sales"))
    sums = [F.avg("total_sales").alias("baseline")]
    for x in covariates:
        sums += [F.avg(F.when(F.col(x), F.col("total_sales"))).alias(f"treated_{x}"), F.count_if(x).alias(f"rows_{x}")]
    return totals.join(flagged, ["store", "date"]).groupBy("store").agg(*sums).select(
        "store", *[percent_change(f"treated_{x}", "baseline").alias(f"lift_{x}") for x in covariates],
        *[f"rows_{x}" for x in covariates])


def one_covariate(lifts: DataFrame, x: str) -> DataFrame:
    """store, lift of one covariate for every store with a high row."""
    return lifts.where(F.col(f"rows_{x}") > 0).select("store", F.col(f"lift_{x}").alias("lift"))


def covariate_lift_raw(sales: DataFrame, features: DataFrame, x: str) -> DataFrame:
    """store, lift (unrounded) for every store with at least one high joined row."""
    return one_covariate(covariate_lifts(weekly_totals(sales), features, (x,)), x)


def rounded_lift(raw: DataFrame) -> DataFrame:
    return raw.select("store", round_half_up("lift", PERCENT_PLACES).alias("percent_change"))


def summarize_change(raw: DataFrame) -> DataFrame:
    """Chain-wide max, min and unweighted mean of per-store unrounded lifts, each
    rounded once; one row, all NULL when no store has a value."""
    return raw.agg(
        round_half_up(F.max("lift"), PERCENT_PLACES).alias("max_change"),
        round_half_up(F.min("lift"), PERCENT_PLACES).alias("min_change"),
        round_half_up(F.avg("lift"), PERCENT_PLACES).alias("average_change"),
    )


def covariate_lift(sales: DataFrame, features: DataFrame, x: str) -> DataFrame:
    """Per store, percent change of mean weekly sales in weeks whose covariate
    ``x`` is above the store's mean of ``x``. Columns: store, percent_change."""
    return rounded_lift(covariate_lift_raw(sales, features, x))


def covariate_lift_summary(sales: DataFrame, features: DataFrame, x: str) -> DataFrame:
    return summarize_change(covariate_lift_raw(sales, features, x))


def fuel_price_lift(sales, features):
    return covariate_lift(sales, features, "fuel_price")


def temperature_lift(sales, features):
    return covariate_lift(sales, features, "temperature")


def unemployment_lift(sales, features):
    return covariate_lift(sales, features, "unemployment")


def cpi_lift(sales, features):
    return covariate_lift(sales, features, "cpi")


def holiday_lift_raw(sales: DataFrame, key: str = "store") -> DataFrame:
    """key, lift: mean holiday-row totals against mean totals over all weeks.

    The holiday flag is applied per department row before summing, so a week
    with mixed flags contributes only its flagged rows. One pass over sales.
    """
    return holiday_lift_from_weekly(weekly_totals(sales, key=key), key)


def holiday_lift_from_weekly(weekly: DataFrame, key: str = "store") -> DataFrame:
    per_key = (weekly.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.avg("total_sales").alias("baseline"),
                    F.avg(F.when(F.col("holiday_rows") > 0, F.col("holiday_sales"))).alias("treated"),
                    F.sum("holiday_rows").alias("treated_rows")))
    return (per_key.where(F.col("treated_rows") > 0)
            .select(key, percent_change("treated", "baseline").alias("lift")))


def holiday_lift(sales: DataFrame) -> DataFrame:
    return rounded_lift(holiday_lift_raw(sales))


def holiday_lift_summary(sales: DataFrame) -> DataFrame:
    return summarize_change(holiday_lift_raw(sales))


def dept_holiday_lift(sales: DataFrame) -> DataFrame:
    """Holiday lift per department over chain-wide department-week totals.

    Where few stores sell in a department, its weeks are almost as many as its rows. Rows
    are dealt out by department and week before they are summed, so that a task holds its
    share of the sums and not one for nearly every row of its input.
    """
    dealt = (sales.where(F.col("dept").isNotNull()).select("dept", "date", "weekly_sales", "is_holiday")
             .repartition("dept", "date"))
    return holiday_lift_raw(dealt, key="dept").select(
        "dept", round_half_up("lift", PERCENT_PLACES).alias("percent_change"))


MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")


def promoted() -> Column:
    """Whether a covariate row has any markdown above 0."""
    any_markdown = F.lit(False)
    for m in MARKDOWNS:
        any_markdown = any_markdown | F.coalesce(F.col(m) > 0, F.lit(False))
    return any_markdown


def markdown_lift(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Per store, lift of weeks with any positive markdown against all joined
    weeks, with the number of promoted joined rows."""
    joined = weekly_totals_with_features(sales, features, columns=MARKDOWNS) \
        .select("store", "total_sales", promoted().alias("promoted"))
    per_store = joined.groupBy("store").agg(
        F.avg("total_sales").alias("baseline"),
        F.avg(F.when(F.col("promoted"), F.col("total_sales"))).alias("treated"),
        F.count(F.when(F.col("promoted"), F.lit(1))).alias("promoted_weeks"),
    )
    return per_store.where(F.col("promoted_weeks") > 0).select(
        "store", "promoted_weeks",
        round_half_up(percent_change("treated", "baseline"), PERCENT_PLACES).alias("percent_change"))


def weeks_above_store_mean(features: DataFrame, x: str = "fuel_price") -> DataFrame:
    """Feature rows whose covariate is strictly above their store's mean."""
    keyed = features.where(F.col("store").isNotNull())
    mean = exact_total(f"{x}_near", f"{x}_far", f"{x}_count")
    return (keyed.select("store", "date", x).join(exact_sums(keyed, ["store"], [x]), "store").where(exceeds_mean(x))
            .select("store", "date", x, mean.alias(f"store_mean_{x}")))


def store_covariate_means(features: DataFrame) -> DataFrame:
    """Per store value (NULL included), feature row count and covariate means."""
    return features.groupBy("store").agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("fuel_price").alias("avg_fuel_price"),
        F.avg("cpi").alias("avg_cpi"),
        F.avg("unemployment").alias("avg_unemployment"),
    )


def _covariate_lift_sql(x: str) -> str:
    # Exact threshold: compare decimals made from each value's shortest text.
    return f"""
with weekly as (select store, date, sum(weekly_sales) as total from dept_weekly group by all),
exact as (select store, date, try_cast({x}::varchar as decimal(38,18)) as x from store_features),
marked as (select store, date, x * count(x) over per_store > sum(x) over per_store as above
           from exact window per_store as (partition by store)),
l as (select store, 100 * (avg(total) filter (where above) / nullif(avg(total), 0) - 1) as lift
      from marked join weekly using (store, date) group by store having bool_or(above))
"""


def covariate_lift_sql(x: str) -> str:
    return _covariate_lift_sql(x) + "select store, round(lift, 6) as percent_change from l"


def covariate_lift_summary_sql(x: str) -> str:
    return _covariate_lift_sql(x) + (
        "select round(max(lift), 6) as max_change, round(min(lift), 6) as min_change, "
        "round(avg(lift), 6) as average_change from l")


FUEL_PRICE_LIFT_SQL = covariate_lift_sql("fuel_price")
FUEL_PRICE_LIFT_SUMMARY_SQL = covariate_lift_summary_sql("fuel_price")
TEMPERATURE_LIFT_SQL = covariate_lift_sql("temperature")
TEMPERATURE_LIFT_SUMMARY_SQL = covariate_lift_summary_sql("temperature")
UNEMPLOYMENT_LIFT_SQL = covariate_lift_sql("unemployment")
UNEMPLOYMENT_LIFT_SUMMARY_SQL = covariate_lift_summary_sql("unemployment")
CPI_LIFT_SQL = covariate_lift_sql("cpi")

def _holiday_lift_sql(key: str) -> str:
    return f"""
with weekly as (select {key}, date, sum(weekly_sales) as total, bool_or(is_holiday) as has_holiday,
                       sum(weekly_sales) filter (where is_holiday) as holiday_total
                from dept_weekly where {key} is not null group by all),
l as (select {key}, 100 * (avg(holiday_total) / nullif(avg(total), 0) - 1) as lift
      from weekly group by {key} having bool_or(has_holiday))
"""


HOLIDAY_LIFT_SQL = _holiday_lift_sql("store") + "select store, round(lift, 6) as percent_change from l"
HOLIDAY_LIFT_SUMMARY_SQL = _holiday_lift_sql("store") + (
    "select round(max(lift), 6) as max_change, round(min(lift), 6) as min_change, "
    "round(avg(lift), 6) as average_change from l")
DEPT_HOLIDAY_LIFT_SQL = _holiday_lift_sql("dept") + "select dept, round(lift, 6) as percent_change from l"

MARKDOWN_LIFT_SQL = """
with w as (select store, date, sum(weekly_sales) as t from dept_weekly group by store, date),
j as (select w.store, w.t,
             coalesce(f.markdown1 > 0, false) or coalesce(f.markdown2 > 0, false)
             or coalesce(f.markdown3 > 0, false) or coalesce(f.markdown4 > 0, false)
             or coalesce(f.markdown5 > 0, false) as promoted
      from w join store_features f on w.store = f.store and w.date = f.date)
select store, count(*) filter (where promoted) as promoted_weeks,
       round((avg(t) filter (where promoted) / nullif(avg(t), 0) - 1) * 100, 6) as percent_change
from j group by store having count(*) filter (where promoted) > 0
"""

WEEKS_ABOVE_STORE_MEAN_SQL = """
with f as (select store, date, fuel_price,
                  cast(cast(fuel_price as varchar) as decimal(38,18)) as x
           from store_features where store is not null),
mx as (select store, sum(x) as sx, count(x) as nx, avg(fuel_price) as mean_fuel
       from f group by store)
select f.store, f.date, f.fuel_price, mx.mean_fuel as store_mean_fuel_price
from f join mx on f.store = mx.store where f.x * mx.nx > mx.sx
"""

STORE_COVARIATE_MEANS_SQL = """
select store, count(*) as feature_rows, avg(temperature) as avg_temperature,
       avg(fuel_price) as avg_fuel_price, avg(cpi) as avg_cpi,
       avg(unemployment) as avg_unemployment
from store_features group by store
"""

WEEKLY_TOTALS_WITH_FEATURES_SQL = """
with w as (select store, date, sum(weekly_sales) as total_sales from dept_weekly
           group by store, date)
select w.store, w.date, w.total_sales, f.temperature, f.fuel_price, f.cpi, f.unemployment,
       f.is_holiday
from w join store_features f on w.store = f.store and w.date = f.date
"""
