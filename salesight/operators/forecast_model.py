"""A learned forecast of each store's sales for the coming weeks.

Training rows pair a forecast origin (a store's observed week) with a target
week ``horizon`` weeks later. Features known at the origin (latest total, mean of
the last four weeks, the total one year before the target) are combined with
the covariates published for the target week (the covariate table runs ahead of
sales) and the store format. The model predicts the target total relative to the
size of the origin's last four totals, whatever their sign, so one model serves
stores of every size. It is a
gradient-boosted tree ensemble from Spark ML, trained distributed; every
feature is built with joins and windows over store-week totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_week_date
from ..session import ensure_checkpoint_dir
from .stores import normalized_store_type
from .timeseries import dated_weekly_totals

HORIZONS = (1, 2, 3, 4)
OPEN_WEEKS = 4
FEATURE_COLUMNS = ("horizon", "level_ratio", "last_ratio", "season_ratio", "temperature", "fuel_price", "cpi",
                   "unemployment", "covariates_missing", "holiday", "week_sin", "week_cos")
MISSING = -1.0e6
#: Training rows that one task reads in each boosting round, on average at most.
TASK_ROWS = 200_000


def _origins(sales: DataFrame) -> DataFrame:
    """Per store and observed week: latest total and mean of the last four weeks."""
    dated = dated_weekly_totals(sales, keep_null_totals=False).select("store", "week_date", "total_sales")
    day = F.datediff(F.col("week_date"), F.lit("1970-01-01").cast("date"))
    frame = Window.partitionBy("store").orderBy(day).rangeBetween(-21, 0)
    return dated.select("store", F.col("week_date").alias("origin"),
                        F.col("total_sales").alias("last_total"),
                        F.avg("total_sales").over(frame).alias("level"),
                        F.greatest(F.avg(F.abs("total_sales")).over(frame), F.lit(1.0)).alias("scale"))


def _target_covariates(features: DataFrame) -> DataFrame:
    """One covariate row per store and parsed week (repeats averaged)."""
    return (features.select("store", parse_week_date("date").alias("week_date"), "temperature",
                            "fuel_price", "cpi", "unemployment",
                            F.col("is_holiday").cast("double").alias("holiday"))
            .where(F.col("store").isNotNull() & F.col("week_date").isNotNull())
            .groupBy("store", "week_date")
            .agg(*[F.avg(c).alias(c) for c in ("temperature", "fuel_price", "cpi", "unemployment",
                                                "holiday")]))


def forecast_rows(sales: DataFrame, features: DataFrame, stores: DataFrame,
                  horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Origin x horizon rows with features and, where observed, the target."""
    totals = dated_weekly_totals(sales, keep_null_totals=False).select("store", "week_date", "total_sales")
    rows = (_origins(sales)
            .withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons])))
            .withColumn("target_week", F.date_add("origin", F.col("horizon") * 7)))
    target = totals.select("store", F.col("week_date").alias("target_week"),
                           F.col("total_sales").alias("target_total"))
    season = totals.select("store", F.date_add("week_date", 364).alias("target_week"),
                           F.col("total_sales").alias("season_total"))
    covs = _target_covariates(features).withColumnRenamed("week_date", "target_week")
    kinds = stores.select("store", normalized_store_type().alias("store_type"))
    scale = F.col("scale")
    week_angle = F.weekofyear("target_week") * F.lit(2 * 3.141592653589793 / 52.0)
    return (rows.join(target, ["store", "target_week"], "left")
            .join(season, ["store", "target_week"], "left")
            .join(covs, ["store", "target_week"], "left")
            .join(kinds, "store", "left")
            .select("store", "origin", "target_week", "horizon", "level", "scale", "target_total",
                    F.coalesce("store_type", F.lit("UNKNOWN")).alias("store_type"),
                    (F.col("level") / scale).alias("level_ratio"),
                    (F.col("last_total") / scale).alias("last_ratio"),
                    (F.coalesce("season_total", "level") / scale).alias("season_ratio"),
                    # Trees split on a sentinel below any real value for a
                    # covariate not yet published, with an explicit flag beside it.
                    *[F.coalesce(c, F.lit(MISSING)).alias(c)
                      for c in ("temperature", "fuel_price", "cpi", "unemployment")],
                    F.when(F.col("cpi").isNull() | F.col("unemployment").isNull()
                           | F.col("temperature").isNull() | F.col("fuel_price").isNull(), 1.0)
                    .otherwise(0.0).alias("covariates_missing"),
                    F.coalesce("holiday", F.lit(0.0)).alias("holiday"),
                    F.sin(week_angle).alias("week_sin"), F.cos(week_angle).alias("week_cos"),
                    (F.col("target_total") / scale).alias("label")))


def _pipeline(seed: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor
    return Pipeline(stages=[
        StringIndexer(inputCol="store_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*FEATURE_COLUMNS, "type_vec"], outputCol="features",
                        handleInvalid="keep"),
        # Absolute loss: a few amounts are 1000 times too large, and squared
        # loss would chase them.
        # Leaves of at least 20 rows keep the trees from memorising single
        # store-weeks when the history is short.
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=3,
                     minInstancesPerNode=20, stepSize=0.1, lossType="absolute", seed=seed),
    ])


def spread_rows(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` in as many partitions as keep each near ``task_rows``; few rows stay where they are.

    The joins before deal out narrow store-weeks, which take many times that space as
    training rows. Every boosting round reads them all again.
    """
    partitions = -(-rows.count() // task_rows)
    if partitions <= rows.rdd.getNumPartitions():
        return rows
    # Sorted, so that a rerun samples the same rows for the trees' splits.
    keys = ["store", "origin", "horizon"]
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys, "label", "last_ratio")


def fit_forecast_model(rows: DataFrame, seed: int = 17):
    """Train on rows whose target is observed."""
    return _pipeline(seed).fit(rows.where(F.col("label").isNotNull()))


def holdout_accuracy(sales: DataFrame, features: DataFrame, stores: DataFrame,
                     holdout_weeks: int = 8, seed: int = 17) -> DataFrame:
    """Train on targets before the last ``holdout_weeks`` weeks of the chain's
    history and score the rest: weighted absolute percentage error of the model
    and of the naive forecast (the four-week mean), per horizon."""
    rows = forecast_rows(sales, features, stores).where(F.col("label").isNotNull())
    last = rows.agg(F.max("target_week").alias("last"))
    tagged = rows.crossJoin(F.broadcast(last)).withColumn(
        "held_out", F.col("target_week") > F.date_sub("last", 7 * holdout_weeks))
    train = tagged.where(~F.col("held_out") & (F.col("origin") <= F.date_sub("last", 7 * holdout_weeks)))
    test = tagged.where(F.col("held_out") & (F.col("origin") <= F.date_sub("last", 7 * holdout_weeks)))
    model = _pipeline(seed).fit(train)
    scored = model.transform(test).withColumn("forecast", F.col("prediction") * F.col("scale"))
    err = F.abs(F.col("target_total") - F.col("forecast"))
    naive = F.abs(F.col("target_total") - F.col("level"))
    return scored.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(err) / F.sum(F.abs("target_total"))).alias("model_wape"),
        (F.sum(naive) / F.sum(F.abs("target_total"))).alias("naive_wape"))


def weekly_sales_forecast_model(sales: DataFrame, features: DataFrame, stores: DataFrame,
                                seed: int = 17) -> DataFrame:
    """Train on all observed history, then forecast each open store's next weeks
    from its latest observed week: store, horizon, forecast_week, forecast_sales.

    Open are stores with sales in the last ``OPEN_WEEKS`` weeks of the chain's history.
    The department table is summed once, into a stored table of all training rows.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    rows = forecast_rows(sales, features, stores).checkpoint()
    model = fit_forecast_model(spread_rows(rows), seed)
    last = rows.agg(F.max("origin")).first()[0]
    latest = (rows.groupBy("store").agg(F.max("origin").alias("origin"))
              .where(F.col("origin") > F.date_sub(F.lit(last), 7 * OPEN_WEEKS)))
    future = rows.join(latest, ["store", "origin"])
    return (model.transform(future)
            .select("store", F.col("horizon").cast("int").alias("horizon"),
                    F.col("target_week").alias("forecast_week"),
                    (F.col("prediction") * F.col("scale")).alias("forecast_sales")))
