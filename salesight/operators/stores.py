"""Store-level reports: average sales, best and worst store, store formats.

All of them start from store-week totals (see ``weekly``), so the large
department table is aggregated once, map-side first, before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact_mean, exact_total, parse_week_date, round_half_up
from ..functions.metrics import MONEY_PLACES
from ..sources.landing import SCAN_STORES_FILE_SQL, scan_stores_file
from .weekly import exact_weekly_totals, weekly_totals

#: Width of the bands of average sales in which stores are ranked.
RANK_BAND = 100.0


def store_sums(weekly: DataFrame) -> DataFrame:
    """Per store value (NULL included), from exact store-week totals: its number of non-NULL
    weekly totals (``weeks``), the exact sum of its sales (``near``, ``far``), their plain sum
    (``total``) and how many amounts are ``not_finite``, which only the plain sum can hold."""
    return added_sums(weekly.select(
        "store", F.col("total_sales").isNotNull().cast("long").alias("weeks"), F.col("weekly_sales_near").alias("near"),
        F.col("weekly_sales_far").alias("far"), "not_finite", F.col("total_sales").alias("total")))


def added_sums(parts: DataFrame, *more: str) -> DataFrame:
    """Sums of the same stores added up, with the further counts ``more``."""
    counts = [F.sum(c).alias(c) for c in ("weeks", "not_finite", "total", *more)]
    return parts.groupBy("store").agg(*counts, F.sum("near").cast("decimal(38,10)").alias("near"),
                                      F.flatten(F.collect_list("far")).alias("far"))


def _mean_or_plain(exact: Column, plain: Column) -> Column:
    return F.when(F.col("not_finite") > 0, plain).otherwise(exact)


def store_means(sales: DataFrame) -> DataFrame:
    """Per store value (NULL included): unrounded mean of its non-NULL weekly
    totals (``mean_total``) and the sum of all its sales (``store_total``)."""
    return store_sums(exact_weekly_totals(sales)).select(
        "store", _mean_or_plain(exact_total("near", "far", "weeks"), F.col("total") / F.col("weeks")).alias("mean_total"),
        _mean_or_plain(exact_total("near", "far"), F.col("total")).alias("store_total"))


def average_of_sums(sums: DataFrame, *more: str) -> DataFrame:
    """store, avg_sales in whole cents, and the columns ``more``."""
    plain = round_half_up(F.col("total") / F.col("weeks"), MONEY_PLACES)
    return sums.select("store", _mean_or_plain(exact_mean("near", "far", "weeks"), plain).alias("avg_sales"), *more)


def store_average_from_weekly(weekly: DataFrame) -> DataFrame:
    return average_of_sums(store_sums(weekly))


def store_average_sales(sales: DataFrame) -> DataFrame:
    """Mean weekly store sales per store, rounded half up to cents.

    Departments are summed per store and week text first; the NULL store is its
    own row. Columns: store, avg_sales.
    """
    return store_average_from_weekly(exact_weekly_totals(sales))


def store_extremes(sales: DataFrame) -> DataFrame:
    return extremes_of_averages(store_average_sales(sales))


def extremes_of_averages(averages: DataFrame) -> DataFrame:
    """Best and worst stores by rounded average, every tie kept.

    With m stores tied at the top and n at the bottom the result has m x n rows;
    that product is the report's definition. The one-row bounds are attached with
    a broadcast join (an ungrouped aggregate is always one row), and the pairing
    only sees the two tie sets, never the whole store list twice.
    """
    bounds = averages.agg(F.max("avg_sales").alias("hi"), F.min("avg_sales").alias("lo"))
    tied = averages.join(
        F.broadcast(bounds),
        (F.col("avg_sales") == F.col("hi")) | (F.col("avg_sales") == F.col("lo")))
    best = tied.where(F.col("avg_sales") == F.col("hi")).select(
        F.col("store").alias("max_store"), F.col("avg_sales").alias("max_performance"))
    worst = tied.where(F.col("avg_sales") == F.col("lo")).select(
        F.col("store").alias("min_store"), F.col("avg_sales").alias("min_performance"))
    return best.crossJoin(worst)


def top_stores_by_average(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stores with the highest rounded average, ranked 1..n.

    Ties on the average are broken by store number. The sort is a top-k
    (``TakeOrderedAndProject``): each partition keeps its best n before merging.
    """
    top = (store_average_sales(sales)
           .where(F.col("store").isNotNull() & F.col("avg_sales").isNotNull())
           .orderBy(F.desc("avg_sales"), F.asc("store"))
           .limit(n))
    order = Window.orderBy(F.desc("avg_sales"), F.asc("store"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "store", "avg_sales")


def normalized_store_type(type_col: str = "type"):
    """Store format with surrounding blanks removed and upper-cased."""
    return F.upper(F.trim(F.col(type_col)))


def store_type_summary(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store format: selling stores, unweighted mean of their weekly means,
    and their total sales. Only stores present in both tables count."""
    joined = store_means(sales).where(F.col("store").isNotNull()).join(
        stores.select("store", normalized_store_type().alias("store_type")), "store")
    return joined.groupBy("store_type").agg(
        F.count(F.lit(1)).alias("stores"),
        F.avg("mean_total").alias("avg_store_sales"),
        F.sum("store_total").alias("total_sales"),
    )


def store_weekly_totals_by_type(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Chain-wide sales per store format and calendar week, with the stores that sold.

    Sales are summed per store and week before the join, so the join sees no department rows.
    """
    weekly = weekly_totals(sales).select("store", parse_week_date("date").alias("week_date"), "total_sales")
    kinds = stores.select("store", normalized_store_type().alias("store_type"))
    return (weekly.where(F.col("week_date").isNotNull()).join(kinds, "store").groupBy("store_type", "week_date")
            .agg(F.countDistinct("store").alias("stores"), F.sum("total_sales").alias("total_sales")))


def sales_per_square_foot(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Mean weekly sales per store divided by its floor area (size above 0)."""
    means = store_means(sales).where(F.col("store").isNotNull() & F.col("mean_total").isNotNull())
    sized = stores.where(F.col("size").isNotNull() & (F.col("size") > 0)).select("store", "size")
    return means.join(sized, "store").select(
        "store", "size", F.col("mean_total").alias("avg_weekly_sales"),
        (F.col("mean_total") / F.col("size")).alias("sales_per_sqft"))


def store_rank_within_type(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Competition rank (1 + stores strictly higher) of each store's rounded
    average within its format.

    Stores are ranked inside narrow bands of averages, on top of the number of stores in
    higher bands, so no task sorts all stores of a format.
    """
    ranked = (store_average_sales(sales)
              .where(F.col("store").isNotNull() & F.col("avg_sales").isNotNull())
              .join(stores.select("store", normalized_store_type().alias("store_type")), "store")
              .withColumn("band", F.round(F.col("avg_sales") / RANK_BAND)))
    higher = Window.partitionBy("store_type").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = ranked.groupBy("store_type", "band").agg(F.count(F.lit(1)).alias("stores")).select(
        F.col("store_type").alias("banded_type"), F.col("band").alias("of_band"),
        F.coalesce(F.sum("stores").over(higher), F.lit(0)).alias("above"))
    within = F.rank().over(Window.partitionBy("store_type", "band").orderBy(F.desc("avg_sales")))
    return (ranked.withColumn("within", within)
            .join(bands, F.col("store_type").eqNullSafe(F.col("banded_type")) & (F.col("band") == F.col("of_band")))
            .select("store", "store_type", "avg_sales", (F.col("above") + F.col("within")).cast("int").alias("type_rank")))


def orphan_sales_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store numbers with sales rows but no store-master row.

    Sales are summed per store before the anti-join, so the join sees one row per
    store instead of every department row.
    """
    per_store = (sales.where(F.col("store").isNotNull())
                 .groupBy("store")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("weekly_sales").alias("total_sales")))
    return per_store.join(stores.select("store"), "store", "left_anti")


def merged_stores(master: DataFrame, lines: DataFrame) -> DataFrame:
    """The store master with delivered store files merged in, one row per store.

    Of several deliveries of a store the latest line counts; values that it lacks stay as
    they were. ``change`` is new, changed, unchanged or not_delivered.
    """
    latest = (scan_stores_file(lines, ("line_id",)).where(F.col("store").isNotNull()).groupBy("store")
              .agg(F.max_by(F.struct("type", "size"), "line_id").alias("new")))
    both = master.select("store", F.struct("type", "size").alias("old")).join(latest, "store", "full")
    merged = both.withColumn("now", F.struct(*[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("type", "size")]))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "not_delivered")
              .when(F.col("now").eqNullSafe(F.col("old")), "unchanged").otherwise("changed"))
    return merged.select("store", "now.*", change.alias("change"))


_WEEKLY_CTE = """
w as (select store, date, sum(cast(cast(weekly_sales as varchar) as decimal(38,10))) as t
      from dept_weekly group by store, date),
m as (select store, avg(t) as mean_total, sum(t) as store_total from w group by store)
"""

STORE_AVERAGE_SALES_SQL = f"""
with {_WEEKLY_CTE}
select store, cast(round(mean_total, 2) as double) as avg_sales from m
"""

STORE_EXTREMES_SQL = f"""
with {_WEEKLY_CTE},
a as (select store, cast(round(mean_total, 2) as double) as avg_sales from m),
b as (select max(avg_sales) as hi, min(avg_sales) as lo from a),
best as (select store as max_store, avg_sales as max_performance from a, b where avg_sales = hi),
worst as (select store as min_store, avg_sales as min_performance from a, b where avg_sales = lo)
select * from best cross join worst
"""

TOP_STORES_BY_AVERAGE_SQL = f"""
with {_WEEKLY_CTE},
a as (select store, cast(round(mean_total, 2) as double) as avg_sales from m
      where store is not null and mean_total is not null)
select cast(row_number() over (order by avg_sales desc, store asc) as integer) as rank,
       store, avg_sales
from a order by avg_sales desc, store asc limit 10
"""

STORE_TYPE_SUMMARY_SQL = f"""
with {_WEEKLY_CTE}
select upper(trim(s.type)) as store_type, count(*) as stores,
       avg(cast(m.mean_total as double)) as avg_store_sales,
       cast(sum(m.store_total) as double) as total_sales
from m join stores s on m.store = s.store
group by upper(trim(s.type))
"""

SALES_PER_SQUARE_FOOT_SQL = f"""
with {_WEEKLY_CTE}
select m.store, s.size, cast(m.mean_total as double) as avg_weekly_sales,
       cast(m.mean_total as double) / s.size as sales_per_sqft
from m join stores s on m.store = s.store
where s.size > 0 and m.mean_total is not null
"""

STORE_RANK_WITHIN_TYPE_SQL = f"""
with {_WEEKLY_CTE},
a as (select m.store, upper(trim(s.type)) as store_type,
             cast(round(m.mean_total, 2) as double) as avg_sales
      from m join stores s on m.store = s.store where m.mean_total is not null)
select store, store_type, avg_sales,
       cast(rank() over (partition by store_type order by avg_sales desc) as integer) as type_rank
from a
"""

ORPHAN_SALES_STORES_SQL = """
select store, count(*) as rows, sum(weekly_sales) as total_sales
from dept_weekly d
where store is not null and not exists (select 1 from stores s where s.store = d.store)
group by store
"""

STORE_WEEKLY_TOTALS_BY_TYPE_SQL = """
with d as (select store, weekly_sales, case when regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                            then try_strptime(date, '%d/%m/%Y')::date end as week_date from dept_weekly)
select upper(trim(s.type)) as store_type, week_date, count(distinct d.store) as stores, sum(weekly_sales) as total_sales
from d join stores s on s.store = d.store where week_date is not null group by 1, 2
"""

MERGED_STORES_SQL = f"""
with d as (select s.store, s.type, s.size from ({SCAN_STORES_FILE_SQL}) s join landing_lines using (file, line_no)
           where s.store is not null qualify row_number() over (partition by s.store order by line_id desc) = 1)
select store, coalesce(d.type, m.type) as type, coalesce(d.size, m.size) as size,
       case when m.store is null then 'new' when d.store is null then 'not_delivered'
            when d.type <> m.type or d.size <> m.size or (m.type is null and d.type is not null)
                 or (m.size is null and d.size is not null) then 'changed' else 'unchanged' end as change
from stores m full join d using (store)
"""
