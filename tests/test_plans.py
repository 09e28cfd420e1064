"""Physical plans of the main reports: the department table is scanned once,
with filters pushed to the scan and only the needed columns read."""

import contextlib
import io
import re

import pytest

from salesight.operators import forecast_model
from salesight.operators.lift import dept_holiday_lift
from salesight.plans import batch
from tests.support import data_dir


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans_of(plan: str, table: str) -> list[str]:
    """The detail blocks of the Parquet scans of ``table``."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"/{table}.parquet" in b]


@pytest.mark.parametrize("name", ["fuel_price_lift", "temperature_lift", "unemployment_lift",
                                  "holiday_lift", "next_week_forecast", "store_average_sales"])
def test_department_table_scanned_once_with_pruned_columns(spark, name):
    plan = formatted_plan(getattr(batch, name)(spark, data_dir("sf0.01")))
    scans = scans_of(plan, "dept_weekly")
    assert len(scans) == 1
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scans[0]).group(1)
    assert "dept:" not in read_schema
    assert "Python" not in plan


def test_covariate_lift_pushes_null_filters_to_scans(spark):
    plan = formatted_plan(batch.fuel_price_lift(spark, data_dir("sf0.01")))
    for scan in scans_of(plan, "dept_weekly") + scans_of(plan, "store_features"):
        assert "PushedFilters: [IsNotNull(store)" in scan
    for scan in scans_of(plan, "store_features"):
        read_schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        assert "markdown1" not in read_schema and "temperature" not in read_schema


def first_step(plan: str) -> str:
    """Whether rows are dealt out or grouped first."""
    return next(step for step in re.findall(r"\n\(\d+\) (\w+)", plan) if step in ("Exchange", "HashAggregate"))


def test_many_training_rows_are_spread_over_tasks(spark):
    rows = spark.range(0, 4000, numPartitions=1).selectExpr(
        "id % 50 as store", "date_add(date'2019-01-04', int(id)) as origin", "1 as horizon",
        "1.0 as label", "double(id) as last_ratio")
    spread = forecast_model.spread_rows(rows, task_rows=500)
    held = spread.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(held) == 8 and max(held) < 1000
    assert sorted(spread.collect()) == sorted(rows.collect())
    assert forecast_model.spread_rows(rows, task_rows=4000) is rows
