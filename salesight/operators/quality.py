"""Data-quality views of the sales and covariate tables: suspect rows, exact
repeats, conflicting holiday flags, missing covariates and load audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_week_date
from ..schemas import SALES

SALES_COLUMNS = tuple(f.name for f in SALES.fields)


def equal_rows_together(sales: DataFrame) -> DataFrame:
    """The sales columns, dealt out so that equal rows meet in one task.

    Few rows have copies, so grouping each input split first would hold nearly all its rows
    in memory and spare the shuffle next to nothing.
    """
    return sales.select(*SALES_COLUMNS).repartition(*SALES_COLUMNS)


def row_copies(sales: DataFrame) -> DataFrame:
    """Each distinct sales row (NULL equal to NULL) with its number of copies."""
    return equal_rows_together(sales).groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    return row_copies(sales).where(F.col("copies") >= 2)


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Each distinct row once; applying it twice equals applying it once."""
    return equal_rows_together(sales).distinct()


def sales_quality_report(sales: DataFrame) -> DataFrame:
    """Per store value (NULL included): rows, NULL and negative amounts,
    unreadable week texts and exact repeats, from one pass over distinct rows."""
    copies = F.col("copies")

    def counted(cond):
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("bigint")

    return row_copies(sales).groupBy("store").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        counted(F.col("weekly_sales").isNull()).alias("null_sales"),
        counted(F.col("weekly_sales") < 0).alias("negative_sales"),
        counted(parse_week_date("date").isNull()).alias("bad_dates"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def holiday_flag_conflicts(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Store-weeks whose non-NULL holiday flags disagree, within the department
    rows or between sales and covariates."""
    def flags(df: DataFrame, prefix: str) -> DataFrame:
        return (df.where(F.col("store").isNotNull() & F.col("date").isNotNull())
                .groupBy("store", "date")
                .agg(F.count(F.when(F.col("is_holiday") == F.lit(True), 1)).alias(f"{prefix}_true"),
                     F.count(F.when(F.col("is_holiday") == F.lit(False), 1)).alias(f"{prefix}_false")))

    both = flags(sales, "sales").join(flags(features, "feature"), ["store", "date"], "full")
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c)
              for c in ("sales_true", "sales_false", "feature_true", "feature_false")]
    out = both.select("store", "date", *counts)
    return out.where((F.col("sales_true") + F.col("feature_true") > 0)
                     & (F.col("sales_false") + F.col("feature_false") > 0))


FEATURE_NULL_COLUMNS = ("temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
                        "markdown4", "markdown5", "cpi", "unemployment", "is_holiday")


def feature_null_rates(features: DataFrame, columns: tuple[str, ...] = FEATURE_NULL_COLUMNS) -> DataFrame:
    """Share of NULLs per covariate column: one aggregation pass, then unpivot."""
    counts = features.agg(F.count(F.lit(1)).alias("rows"),
                          *[F.count(c).alias(f"n_{c}") for c in columns])
    stacked = counts.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("filled")) for c in columns
    ])).alias("s"))
    return stacked.select(
        F.col("s.column_name").alias("column_name"), "rows",
        (F.col("rows") - F.col("s.filled")).alias("null_rows"),
        F.try_divide((F.col("rows") - F.col("s.filled")).cast("double"), F.col("rows")).alias("null_share"),
    )


def sales_feature_coverage(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Per store: weeks with sales but no covariates and the reverse, by exact text."""
    s = sales.where(F.col("store").isNotNull()).select("store", "date").distinct() \
        .withColumn("in_s", F.lit(True))
    f = features.where(F.col("store").isNotNull()).select("store", "date").distinct() \
        .withColumn("in_f", F.lit(True))
    both = s.join(f, ["store", "date"], "full")
    has_date = F.col("date").isNotNull()
    in_s = F.coalesce(F.col("in_s"), F.lit(False))
    in_f = F.coalesce(F.col("in_f"), F.lit(False))
    return both.groupBy("store").agg(
        F.count(F.when(has_date & in_s, 1)).alias("sales_weeks"),
        F.count(F.when(has_date & in_s & ~in_f, 1)).alias("sales_weeks_without_features"),
        F.count(F.when(has_date & in_f, 1)).alias("feature_weeks"),
        F.count(F.when(has_date & in_f & ~in_s, 1)).alias("feature_weeks_without_sales"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (0 for an empty table)."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


_PARSED = ("case when regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
           "then try_strptime(date, '%d/%m/%Y')::date end")

DUPLICATE_SALES_ROWS_SQL = """
select store, dept, date, weekly_sales, is_holiday, count(*) as copies
from dept_weekly group by all having count(*) >= 2
"""

SALES_QUALITY_REPORT_SQL = f"""
with c as (select store, dept, date, weekly_sales, is_holiday, count(*) as n
           from dept_weekly group by all)
select store, sum(n)::bigint as rows,
       coalesce(sum(n) filter (where weekly_sales is null), 0)::bigint as null_sales,
       coalesce(sum(n) filter (where weekly_sales < 0), 0)::bigint as negative_sales,
       coalesce(sum(n) filter (where {_PARSED} is null), 0)::bigint as bad_dates,
       (sum(n) - count(*))::bigint as repeated_rows
from c group by store
"""

HOLIDAY_FLAG_CONFLICTS_SQL = """
with s as (select store, date, count(*) filter (where is_holiday) as st,
                  count(*) filter (where not is_holiday) as sf
           from dept_weekly where store is not null and date is not null group by store, date),
f as (select store, date, count(*) filter (where is_holiday) as ft,
             count(*) filter (where not is_holiday) as ff
      from store_features where store is not null and date is not null group by store, date),
j as (select coalesce(s.store, f.store) as store, coalesce(s.date, f.date) as date,
             coalesce(st, 0) as sales_true, coalesce(sf, 0) as sales_false,
             coalesce(ft, 0) as feature_true, coalesce(ff, 0) as feature_false
      from s full join f on s.store = f.store and s.date = f.date)
select * from j where sales_true + feature_true > 0 and sales_false + feature_false > 0
"""

FEATURE_NULL_RATES_SQL = """
with u as (unpivot (select count(*) as rows,
        count(*) - count(temperature) as temperature, count(*) - count(fuel_price) as fuel_price,
        count(*) - count(markdown1) as markdown1, count(*) - count(markdown2) as markdown2,
        count(*) - count(markdown3) as markdown3, count(*) - count(markdown4) as markdown4,
        count(*) - count(markdown5) as markdown5, count(*) - count(cpi) as cpi,
        count(*) - count(unemployment) as unemployment, count(*) - count(is_holiday) as is_holiday
      from store_features)
    on temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi,
       unemployment, is_holiday
    into name column_name value null_rows)
select column_name, rows, null_rows, null_rows / nullif(rows, 0) as null_share from u
"""

SALES_FEATURE_COVERAGE_SQL = """
with s as (select distinct store, date from dept_weekly where store is not null),
f as (select distinct store, date from store_features where store is not null),
st as (select store from s union select store from f)
select st.store,
  (select count(*) from s where s.store = st.store and s.date is not null) as sales_weeks,
  (select count(*) from s where s.store = st.store and s.date is not null
     and not exists (select 1 from f where f.store = s.store and f.date = s.date))
     as sales_weeks_without_features,
  (select count(*) from f where f.store = st.store and f.date is not null) as feature_weeks,
  (select count(*) from f where f.store = st.store and f.date is not null
     and not exists (select 1 from s where s.store = f.store and s.date = f.date))
     as feature_weeks_without_sales
from st
"""

LOAD_AUDIT_COUNTS_SQL = """
select 'dept_weekly' as table_name, count(*) as row_count from dept_weekly
union all select 'store_features', count(*) from store_features
union all select 'stores', count(*) from stores
union all select 'accounts', count(*) from accounts
"""
