"""Queries without a SQL spelling, checked against brute-force answers computed
here with pandas and numpy on the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from salesight.plans import batch
from tests.support import data_dir

SCALES = ["sf0.01", "odd"]


def pdf(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


def weekly(sales: pd.DataFrame) -> pd.DataFrame:
    g = sales.groupby(["store", "date"], dropna=False)["weekly_sales"]
    return g.sum(min_count=1).rename("t").reset_index()


@pytest.mark.parametrize("scale", SCALES)
def test_approx_median_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    w = weekly(pdf(spark, folder, "dept_weekly")).dropna(subset=["store", "t"])
    got = batch.approx_median_weekly_sales(spark, folder).toPandas().set_index("store")
    assert set(got.index) == set(w["store"].unique())
    for store, grp in w.groupby("store"):
        vals = np.sort(grp["t"].to_numpy())
        n = len(vals)
        assert got.loc[store, "weeks"] == n
        m = got.loc[store, "median_sales"]
        # Totals are sums, so allow for a different order of addition.
        ranks = np.nonzero(np.isclose(vals, m, rtol=1e-12, atol=1e-9))[0] + 1
        assert len(ranks) > 0
        target = math.ceil(n / 2)
        assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_departments_within_error(spark, scale):
    folder = data_dir(scale)
    sales = pdf(spark, folder, "dept_weekly")
    exact = sales.dropna(subset=["store"]).groupby("store")["dept"].nunique()
    got = batch.approx_distinct_departments(spark, folder).toPandas().set_index("store")["depts"]
    assert set(got.index) == set(exact.index)
    for store, e in exact.items():
        assert abs(got[store] - e) <= max(1, 0.05 * e)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_by_type_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    sales = pdf(spark, folder, "dept_weekly").dropna(subset=["weekly_sales"])
    st = pdf(spark, folder, "stores")
    st["store_type"] = st["type"].str.strip(" ").str.upper()
    joined = sales.merge(st[["store", "store_type"]], on="store")
    got = batch.approx_sales_quantiles_by_type(spark, folder).toPandas()
    assert len(got) == joined["store_type"].nunique(dropna=False)
    for _, row in got.iterrows():
        key = row["store_type"]
        grp = joined[joined["store_type"].isna()] if key is None else joined[joined["store_type"] == key]
        vals = np.sort(grp["weekly_sales"].to_numpy())
        n = len(vals)
        assert row["rows"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(vals == row[col])[0] + 1
            assert min(abs(r - math.ceil(q * n)) for r in ranks) <= math.ceil(0.01 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_regression_matches_least_squares(spark, scale):
    folder = data_dir(scale)
    w = weekly(pdf(spark, folder, "dept_weekly"))
    f = pdf(spark, folder, "store_features")
    j = w.dropna(subset=["store", "date"]).merge(f.dropna(subset=["store", "date"]), on=["store", "date"])
    cols = ["t", "temperature", "fuel_price", "cpi", "unemployment", "is_holiday"]
    j = j.dropna(subset=cols)
    got = batch.sales_covariate_regression(spark, folder).toPandas().set_index("store")
    expected_stores = []
    for store, grp in j.groupby("store"):
        x = np.column_stack([np.ones(len(grp)), grp[cols[1:5]].to_numpy(float),
                             grp["is_holiday"].astype(float).to_numpy()])
        y = grp["t"].to_numpy(float)
        if len(grp) < 7 or np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        expected_stores.append(store)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        fitted = got.loc[store, ["b0", "b_temp", "b_fuel", "b_cpi", "b_unemp", "b_holiday"]].to_numpy(float)
        assert np.allclose(fitted, beta, rtol=1e-6, atol=1e-6 * max(1.0, abs(y).max()))
        sse = float(((y - x @ beta) ** 2).sum())
        sst = float(((y - y.mean()) ** 2).sum())
        assert got.loc[store, "n"] == len(grp)
        assert math.isclose(got.loc[store, "r2"], 1 - sse / sst, rel_tol=1e-6, abs_tol=1e-9)
    assert sorted(got.index) == sorted(expected_stores)


def test_sample_is_stratified_and_reproducible(spark):
    folder = data_dir("sf0.1")
    sample = batch.store_sales_sample(spark, folder)
    again = batch.store_sales_sample(spark, folder)
    a = sample.toPandas()
    b = again.toPandas()
    key = ["store", "dept", "date", "weekly_sales", "is_holiday"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    full = spark.read.parquet(f"{folder}/dept_weekly.parquet").groupBy("store").count().collect()
    kept = a["store"].fillna(-1).astype("int64").value_counts()
    for row in full:
        n = row["count"]
        k = int(kept.get(-1 if row["store"] is None else row["store"], 0))
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


@pytest.mark.parametrize("scale", SCALES)
def test_landing_parse_errors_match_python(spark, scale):
    import re
    folder = data_dir(scale)
    lines = pdf(spark, folder, "landing_lines")
    int_re = re.compile(r"[+-]?[0-9]+")
    dbl_re = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    kinds = {"/sales.csv": "LITDB", "/features.csv": "LT" + "D" * 9 + "B", "/stores.csv": "LTL"}

    def bad(kind, text):
        if text in ("", "NA", "\\N") or kind == "T":
            return 0
        if kind in "LI":
            if not int_re.fullmatch(text):
                return 1
            v = int(text)
            limit = 2 ** 63 if kind == "L" else 2 ** 31
            return 0 if -limit <= v < limit else 1
        if kind == "D":
            return 0 if dbl_re.fullmatch(text) and math.isfinite(float(text)) else 1
        return 0 if text.lower() in ("true", "false") else 1

    expected = []
    for _, r in lines.iterrows():
        suffix = next((s for s in kinds if r["file"].endswith(s)), None)
        if suffix is None:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        fields = text.split(",")
        layout = kinds[suffix]
        n_bad = sum(bad(k, fields[i]) for i, k in enumerate(layout) if i < len(fields))
        if len(fields) != len(layout) or n_bad > 0:
            expected.append((r["line_id"], r["file"], r["line_no"], len(fields), n_bad))
    got = [tuple(x) for x in batch.landing_parse_errors(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_store_clusters_assign_every_profiled_store(spark):
    folder = data_dir("sf0.01")
    got = batch.store_clusters(spark, folder).toPandas()
    stores = spark.read.parquet(f"{folder}/dept_weekly.parquet").where("store is not null") \
        .select("store").distinct().count()
    assert len(got) == stores == got["store"].nunique()
    assert got["segment"].between(0, 3).all()


def test_forecast_model_beats_naive_on_held_out_weeks(spark):
    # The largest folder: at sf0.01 the eight held-out weeks hold under 200
    # store-weeks, too few to rank two forecasts reliably.
    from salesight.operators import forecast_model
    from salesight.sources.tables import TableSet
    t = TableSet(spark, data_dir("sf0.1"))
    acc = forecast_model.holdout_accuracy(t.sales, t.features, t.stores).toPandas()
    assert len(acc) == len(forecast_model.HORIZONS)
    weights = acc["rows"]
    assert (acc["model_wape"] * weights).sum() < (acc["naive_wape"] * weights).sum()
    out = batch.weekly_sales_forecast_model(spark, data_dir("sf0.01")).toPandas()
    assert out.groupby("store")["horizon"].nunique().eq(len(forecast_model.HORIZONS)).all()
