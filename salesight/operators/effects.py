"""What moves sales once everything else is held equal: driver effects over the whole
chain, and each store against what comparable stores sell.

Both are least-squares fits with a constant per group. Spark adds up the products of the
centred columns; only those sums, whose number does not depend on the number of sales
rows, are solved in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_up
from ..functions.metrics import PERCENT_PLACES
from ..session import ensure_checkpoint_dir
from .lift import MARKDOWNS, promoted, store_covariate_means, weekly_totals_with_features
from .stores import normalized_store_type, store_means

COVARIATES = ("temperature", "fuel_price", "cpi", "unemployment")
DRIVERS = (*COVARIATES, "markdown")


def _finite(x: str) -> Column:
    return F.abs(F.col(x)) < float("inf")


def chain_driver_effects(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Percent change of weekly sales for one unit more of each driver.

    Logarithms of store-week totals are fitted on temperature, fuel price, CPI,
    unemployment and whether any markdown ran, with a constant per store and per week text.
    Always five rows: driver, effect_pct, and rows, the store-weeks used. The effects are
    NULL where those don't determine all five.

    Store constants drop out by centring each store's rows. The weeks stay as columns, so
    the sums to solve grow with the square of the history's length, not with the stores.
    """
    joined = weekly_totals_with_features(sales, features, (*COVARIATES, *MARKDOWNS))
    used = joined.where((F.col("total_sales") > 0) & _finite("total_sales"))
    for x in COVARIATES:
        used = used.where(_finite(x))
    # Stores are added up in groups of about half a shuffle partition before their sums are shuffled.
    groups = 2 * int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    used = used.select(F.pmod(F.hash("store"), F.lit(groups)).alias("part"), "store", "date", *COVARIATES,
                       promoted().cast("double").alias("markdown"), F.log("total_sales").alias("total"))
    columns = [*DRIVERS, "total"]

    def products(group: pd.DataFrame) -> pd.DataFrame:
        """Sums of products of all pairs of columns; names of weeks start with a blank."""
        store, _ = pd.factorize(group["store"])
        week, weeks = pd.factorize(" " + group["date"])
        given = group[columns].to_numpy()
        rows = np.bincount(store).astype(float)
        means = np.stack([np.bincount(store, x) for x in given.T], axis=1) / rows[:, None]
        values = given - means[store]
        held = np.zeros((len(rows), len(weeks)))
        np.add.at(held, (store, week), 1)
        by_week = np.diag(held.sum(axis=0)) - held.T @ (held / rows[:, None])
        across = np.stack([np.bincount(week, x, len(weeks)) for x in values.T], axis=1)
        whole = np.block([[by_week, across], [across.T, values.T @ values]])
        names = np.array([*weeks, *columns], object)
        a, b = np.nonzero(whole)
        # Squares as given tell a constant column from one that hardly varies.
        return pd.DataFrame({"a": [*names[a], *columns, "rows"], "b": [*names[b], *["given"] * len(columns), "rows"],
                             "value": [*whole[a, b], *(given ** 2).sum(axis=0), float(len(group))]})

    def solve(sums: pd.DataFrame) -> pd.DataFrame:
        value = sums.set_index(["a", "b"])["value"]
        weeks = sorted({a for a in sums["a"] if a.startswith(" ")})
        place = {name: i for i, name in enumerate([*weeks, *columns])}
        inside = sums[sums["a"].isin(place) & sums["b"].isin(place)]
        whole = np.zeros((len(place), len(place)))
        whole[inside["a"].map(place).to_numpy(int), inside["b"].map(place).to_numpy(int)] = inside["value"]
        n, k = len(weeks), len(DRIVERS)
        within, effects = whole[n:, n:], [None] * k
        scale = np.diag(within)[:k]
        if all(s > 1e-20 * value.get((x, "given"), 0.0) for s, x in zip(scale, DRIVERS)):
            left = within - whole[n:, :n] @ np.linalg.pinv(whole[:n, :n], rcond=1e-11, hermitian=True) @ whole[:n, n:]
            unit = np.sqrt(scale)
            alike = left[:k, :k] / np.outer(unit, unit)
            if np.linalg.eigvalsh(alike)[0] > 1e-10:
                effects = np.expm1(np.linalg.solve(alike, left[:k, k] / unit) / unit) * 100
        return pd.DataFrame({"driver": DRIVERS, "effect_pct": pd.array(effects, "Float64"),
                             "rows": int(value["rows", "rows"])})

    # One row of no weight, so that there is an answer without any sales, too.
    start = sales.sparkSession.range(1).select(F.lit("rows").alias("a"), F.lit("rows").alias("b"), F.lit(0.0).alias("value"))
    sums = (used.groupBy("part").applyInPandas(products, "a string, b string, value double").union(start)
            .groupBy("a", "b").agg(F.sum("value").alias("value")))
    return sums.groupBy().applyInPandas(solve, "driver string, effect_pct double, rows long")


def store_sales_vs_expected(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's mean weekly sales against those of stores of its format, size and conditions.

    Logarithms of the means are fitted on the logarithm of the floor area and the store's mean
    temperature, CPI and unemployment, with a constant per format (NULL is one, too). Returns
    store, store_type, avg_sales, expected_sales and gap_pct, positive where the store sells
    more than expected. Stores that lack one of these figures are left out.
    """
    columns = ("area", "avg_temperature", "avg_cpi", "avg_unemployment")
    rows = (store_means(sales).join(stores.select("store", normalized_store_type().alias("store_type"), "size"), "store")
            .join(store_covariate_means(features), "store")
            .where((F.col("mean_total") > 0) & _finite("mean_total") & (F.col("size") > 0))
            .select("store", "store_type", F.col("mean_total").alias("avg_sales"), F.log("mean_total").alias("level"),
                    F.log("size").alias("area"), *columns[1:]))
    for x in columns[1:]:
        rows = rows.where(_finite(x))
    # One row per store, read three times below; the department table is summed once.
    ensure_checkpoint_dir(sales.sparkSession)
    rows = rows.checkpoint()

    means = rows.groupBy("store_type").agg(*[F.avg(x).alias(f"mean_{x}") for x in ("level", *columns)])
    centred = rows.alias("r").join(means.alias("m"), F.col("r.store_type").eqNullSafe(F.col("m.store_type"))).select(
        "r.*", "mean_level", *[(F.col(x) - F.col(f"mean_{x}")).alias(f"own_{x}") for x in ("level", *columns)])
    own = [f"own_{x}" for x in (*columns, "level")]
    sums = centred.agg(F.array(*[F.sum(F.col(a) * F.col(b)) for a in own for b in own]).alias("products"),
                       F.array(*[F.sum(F.col(x) * F.col(x)) for x in columns]).alias("given"))

    def solve(batches):
        for batch in batches:
            fits = []
            for products, given in zip(batch["products"], batch["given"]):
                k = len(given)
                whole = np.array(products, float).reshape(k + 1, k + 1)
                scale, slopes = np.diag(whole)[:k], np.zeros(k)
                # Columns that don't vary within any format explain nothing.
                varies = np.flatnonzero(scale > 1e-20 * np.array(given, float))
                if len(varies):
                    unit = np.sqrt(scale[varies])
                    alike = whole[np.ix_(varies, varies)] / np.outer(unit, unit)
                    slopes[varies] = np.linalg.pinv(alike, rcond=1e-11, hermitian=True) @ (whole[varies, k] / unit) / unit
                fits.append(slopes)
            yield pd.DataFrame({"slopes": fits})

    fit = sums.mapInPandas(solve, "slopes array<double>")
    expected = F.exp(F.col("mean_level") + sum(F.col(f"own_{x}") * F.col("slopes")[i] for i, x in enumerate(columns)))
    # The fit is one row.
    return centred.crossJoin(F.broadcast(fit)).withColumn("expected_sales", expected).select(
        "store", "store_type", "avg_sales", "expected_sales",
        round_half_up((F.col("avg_sales") / F.col("expected_sales") - 1) * 100, PERCENT_PLACES).alias("gap_pct"))
