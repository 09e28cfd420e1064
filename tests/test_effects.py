"""Driver effects and expected store sales against plain least squares with a column per
group, on the stored tables and on small panels made up for the tests."""

import math

import numpy as np
import pandas as pd
import pytest

from salesight.operators import effects
from salesight.plans import batch
from tests.support import data_dir

WEEKS = [f"{day:02d}/01/2021" for day in (1, 8, 15, 22, 29)]


def fitted(y, x, *groups):
    """Least squares with a constant per value of each group: coefficients of ``x`` and fitted values."""
    dummies = [pd.get_dummies(pd.Series(g).fillna("none").astype(str)).to_numpy(float) for g in groups]
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-300)
    design = np.hstack([(x - centre) / scale, *dummies])
    b = np.linalg.lstsq(design, y, rcond=1e-11)[0]
    return b[:x.shape[1]] / scale, design @ b


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_driver_effects_equal_a_fit_with_dummies(spark, scale):
    sales, features = (pd.read_parquet(f"{data_dir(scale)}/{name}.parquet") for name in ("dept_weekly", "store_features"))
    totals = sales.dropna(subset=["store", "date"]).groupby(["store", "date"])["weekly_sales"].sum(min_count=1).reset_index()
    rows = totals.merge(features.dropna(subset=["store", "date"]), on=["store", "date"])
    rows = rows.dropna(subset=["weekly_sales", *effects.COVARIATES])
    rows = rows[(rows["weekly_sales"] > 0) & np.isfinite(rows["weekly_sales"])]
    rows["markdown"] = (rows[list(effects.MARKDOWNS)] > 0).any(axis=1).astype(float)
    slopes, _ = fitted(np.log(rows["weekly_sales"]), rows[list(effects.DRIVERS)].to_numpy(float), rows["store"], rows["date"])
    got = batch.chain_driver_effects(spark, data_dir(scale)).toPandas().set_index("driver")
    assert set(got["rows"]) == {len(rows)}
    for driver, slope in zip(effects.DRIVERS, slopes):
        assert math.isclose(got.loc[driver, "effect_pct"], math.expm1(slope) * 100, rel_tol=1e-6, abs_tol=1e-9), driver


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_expected_sales_equal_a_fit_with_dummies(spark, scale):
    folder = data_dir(scale)
    sales, features, stores = (pd.read_parquet(f"{folder}/{name}.parquet") for name in ("dept_weekly", "store_features", "stores"))
    totals = sales.groupby(["store", "date"], dropna=False)["weekly_sales"].sum(min_count=1)
    rows = totals.groupby("store").mean().rename("avg").reset_index().merge(stores, on="store")
    covariates = ["temperature", "cpi", "unemployment"]
    rows = rows.merge(features.groupby("store")[covariates].mean().reset_index(), on="store").dropna(subset=["avg", "size", *covariates])
    rows = rows[(rows["avg"] > 0) & (rows["size"] > 0)]
    rows["area"] = np.log(rows["size"].astype(float))
    _, level = fitted(np.log(rows["avg"]), rows[["area", *covariates]].to_numpy(float), rows["type"].str.strip(" ").str.upper())
    want = dict(zip(rows["store"], np.exp(level)))
    got = batch.store_sales_vs_expected(spark, folder).collect()
    assert sorted(r.store for r in got) == sorted(want)
    for r in got:
        assert math.isclose(r.expected_sales, want[r.store], rel_tol=1e-8)
        assert math.isclose(r.gap_pct, (r.avg_sales / want[r.store] - 1) * 100, abs_tol=2e-6)
