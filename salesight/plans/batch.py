"""Read-only batch jobs over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables and
returns the result as a DataFrame without running it, so a caller can show,
write or combine it. Jobs that change tables live in ``plans.maintenance`` and
``plans.publish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (accounts, approx, effects, feed, lift, quality, stats, stores, timeseries,
                         weekly)
from ..sources.landing import (landing_parse_errors as _landing_parse_errors,
                               scan_features_file as _scan_features_file,
                               scan_sales_file as _scan_sales_file,
                               scan_stores_file as _scan_stores_file)
from ..sources.tables import TableSet
from .maintenance import adhoc_select as _adhoc_select


def _t(spark: SparkSession, base_dir: str) -> TableSet:
    return TableSet(spark, base_dir)


# Best-and-worst-store report and other store-level views.

def store_weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly.store_weekly_totals(_t(spark, base_dir).sales)


def holiday_weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly.holiday_weekly_totals(_t(spark, base_dir).sales)


def chain_weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly.chain_weekly_totals(_t(spark, base_dir).sales)


def store_average_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return stores.store_average_sales(_t(spark, base_dir).sales)


def store_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return stores.store_extremes(_t(spark, base_dir).sales)


def top_stores_by_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return stores.top_stores_by_average(_t(spark, base_dir).sales)


def store_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stores.store_type_summary(t.sales, t.stores)


def sales_per_square_foot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stores.sales_per_square_foot(t.sales, t.stores)


def store_rank_within_type(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stores.store_rank_within_type(t.sales, t.stores)


def orphan_sales_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stores.orphan_sales_stores(t.sales, t.stores)


# Lift reports.

def fuel_price_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.fuel_price_lift(t.sales, t.features)


def fuel_price_lift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.covariate_lift_summary(t.sales, t.features, "fuel_price")


def temperature_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.temperature_lift(t.sales, t.features)


def temperature_lift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.covariate_lift_summary(t.sales, t.features, "temperature")


def unemployment_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.unemployment_lift(t.sales, t.features)


def unemployment_lift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.covariate_lift_summary(t.sales, t.features, "unemployment")


def cpi_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.cpi_lift(t.sales, t.features)


def holiday_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return lift.holiday_lift(_t(spark, base_dir).sales)


def holiday_lift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return lift.holiday_lift_summary(_t(spark, base_dir).sales)


def dept_holiday_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return lift.dept_holiday_lift(_t(spark, base_dir).sales)


def markdown_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.markdown_lift(t.sales, t.features)


def weeks_above_store_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return lift.weeks_above_store_mean(_t(spark, base_dir).features)


def store_covariate_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return lift.store_covariate_means(_t(spark, base_dir).features)


def weekly_totals_with_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lift.weekly_totals_with_features(t.sales, t.features)


# Week-ordered views and forecasts.

def latest_two_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.latest_two_weeks(_t(spark, base_dir).sales)


def next_week_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.next_week_forecast(_t(spark, base_dir).sales)


def rolling_four_week_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.rolling_four_week_average(_t(spark, base_dir).sales)


def week_over_week_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.week_over_week_change(_t(spark, base_dir).sales)


def store_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.store_year_over_year(_t(spark, base_dir).sales)


def missing_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.missing_weeks(_t(spark, base_dir).sales)


def moving_average_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.moving_average_forecast(_t(spark, base_dir).sales)


def seasonal_naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.seasonal_naive_forecast(_t(spark, base_dir).sales)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.forecast_backtest(_t(spark, base_dir).sales)


def exponential_smoothing_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.exponential_smoothing_forecast(_t(spark, base_dir).sales)


def forward_filled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.forward_filled_features(_t(spark, base_dir).features)


def sale_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.sale_date_parse(_t(spark, base_dir).sales)


# Data quality.

def sales_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sales_quality_report(_t(spark, base_dir).sales)


def duplicate_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_sales_rows(_t(spark, base_dir).sales)


def holiday_flag_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.holiday_flag_conflicts(t.sales, t.features)


def feature_null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.feature_null_rates(_t(spark, base_dir).features)


def sales_feature_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.sales_feature_coverage(t.sales, t.features)


def load_audit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.table_counts({"dept_weekly": t.sales, "store_features": t.features,
                                 "stores": t.stores, "accounts": t.accounts})


# Accounts.

def accounts_except_login(spark: SparkSession, base_dir: str, login: str = "admin") -> DataFrame:
    return accounts.accounts_except_login(_t(spark, base_dir).accounts, login)


def existing_login_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return accounts.existing_login_requests(t["account_requests"], t.accounts)


def duplicate_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.duplicate_logins(_t(spark, base_dir).accounts)


def login_case_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.login_case_collisions(_t(spark, base_dir).accounts)


# Keyed-in record feed.

def feed_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators import feed
    return feed.feed_late_records(_t(spark, base_dir)["sales_feed"])


# Landed files.

def scan_sales_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan_sales_file(_t(spark, base_dir)["landing_lines"])


def scan_features_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan_features_file(_t(spark, base_dir)["landing_lines"])


def scan_stores_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan_stores_file(_t(spark, base_dir)["landing_lines"])


def landing_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landing_parse_errors(_t(spark, base_dir)["landing_lines"])


# Statistics and approximate views.

def covariate_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stats.covariate_correlation(t.sales, t.features)


def sales_covariate_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stats.sales_covariate_regression(t.sales, t.features)


def sales_anomaly_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.sales_anomaly_weeks(_t(spark, base_dir).sales)


def dept_average_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.dept_average_sales(_t(spark, base_dir).sales)


def approx_median_weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_median_weekly_sales(_t(spark, base_dir).sales)


def approx_distinct_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_departments(_t(spark, base_dir).sales)


def approx_sales_quantiles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return approx.approx_sales_quantiles_by_type(t.sales, t.stores)


def store_sales_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                       seed: int = 7) -> DataFrame:
    return approx.store_sales_sample(_t(spark, base_dir).sales, fraction, seed)


def weekly_sales_forecast_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators import forecast_model
    t = _t(spark, base_dir)
    return forecast_model.weekly_sales_forecast_model(t.sales, t.features, t.stores)


def store_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stats.store_clusters(t.sales, t.stores)


# Ad-hoc SQL over the four warehouse tables.

WAREHOUSE_VIEWS = ("dept_weekly", "store_features", "stores", "accounts")

EXAMPLE_ADHOC_SELECT = """
SELECT s.store, s.type, coalesce(d.dept_rows, 0) AS dept_rows, d.total_sales
FROM stores s LEFT JOIN (SELECT store, count(dept) AS dept_rows, sum(weekly_sales) AS total_sales
                         FROM dept_weekly GROUP BY store) d ON d.store = s.store
"""


def adhoc_select(spark: SparkSession, base_dir: str, statement: str = EXAMPLE_ADHOC_SELECT,
                 args: dict | None = None) -> DataFrame:
    """Run a SELECT over the tables of ``base_dir``, each visible under its name.

    The names hold in a session of the query's own and leave the caller's views alone.
    """
    own = spark.newSession()
    t = _t(own, base_dir)
    for name in WAREHOUSE_VIEWS:
        t[name].createOrReplaceTempView(name)
    return _adhoc_select(own, statement, args)


# Reports for planning and for the quality of keyed-in records.

def feed_rejection_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_rejection_reasons(_t(spark, base_dir)["sales_feed"])


def store_weekly_totals_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return stores.store_weekly_totals_by_type(t.sales, t.stores)


def comparable_store_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.comparable_store_growth(_t(spark, base_dir).sales)


def chain_driver_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return effects.chain_driver_effects(t.sales, t.features)


def store_sales_vs_expected(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return effects.store_sales_vs_expected(t.sales, t.features, t.stores)
