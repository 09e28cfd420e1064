"""Approximate views for quick exploration: sketches that merge across splits
(quantile summaries, HyperLogLog++) and a reproducible row sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stores import normalized_store_type
from .weekly import weekly_totals

# Rank error of percentile_approx is about rows / accuracy; 10,000 keeps it far
# inside 1% of the group size while each sketch stays a few kilobytes.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_weekly_sales(sales: DataFrame) -> DataFrame:
    """Per store, the exact number of non-NULL weekly totals and their
    approximate median (always one of the totals)."""
    weekly = (weekly_totals(sales)
              .where(F.col("store").isNotNull() & F.col("total_sales").isNotNull()))
    return weekly.groupBy("store").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.percentile_approx("total_sales", 0.5, QUANTILE_ACCURACY).alias("median_sales"))


def approx_distinct_departments(sales: DataFrame) -> DataFrame:
    """Per store, an approximate count of distinct departments (0 if none)."""
    return (sales.where(F.col("store").isNotNull())
            .groupBy("store")
            .agg(F.approx_count_distinct("dept", DISTINCT_RSD).alias("depts")))


def approx_sales_quantiles_by_type(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of department sales per format.

    The store master is joined to department rows by store number; adaptive
    execution broadcasts it only once its measured size is small.
    """
    rows = (sales.where(F.col("weekly_sales").isNotNull()).select("store", "weekly_sales")
            .join(stores.select("store", normalized_store_type().alias("store_type")), "store"))
    q = F.percentile_approx("weekly_sales", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)),
                            QUANTILE_ACCURACY)
    return (rows.groupBy("store_type")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("store_type", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def store_sales_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    For a file scan the draw is a hash of the seed, the file and the row's
    position in it, so the same seed gives the same sample however the files are
    split into tasks; repeated rows sit at different positions and are drawn
    independently. Every store (NULL included) is sampled at the same rate, so
    the sample is stratified by store. Other inputs use ``DataFrame.sample``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    cols = sales.columns
    try:
        located = sales.select("*", F.col("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_row"))
    except Exception:
        return sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_file"), F.col("_row")), F.lit(buckets))
    return located.where(draw < F.lit(int(fraction * buckets))).select(*cols)


APPROX_DISTINCT_DEPARTMENTS_EXACT_SQL = """
select store, count(distinct dept) as depts from dept_weekly where store is not null group by store
"""
