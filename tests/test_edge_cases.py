"""Edge cases of the reports and of the strict parsers, on rows built here."""

import contextlib
import datetime as dt
import io
import math

import pytest
from salesight.functions import parse_double, parse_long, parse_week_date
from salesight.operators import stores


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_strict_parsers(spark):
    df = spark.createDataFrame(
        [("04/01/2019",), ("4/1/2019",), (" 04/01/2019",), ("2019-01-04",), ("-2016",),
         ("31/02/2019",), ("29/02/2020",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_week_date("t")).collect()]
    assert got == [dt.date(2019, 1, 4), None, None, None, None, None, dt.date(2020, 2, 29), None]
    nums = spark.createDataFrame([("12",), ("+7",), ("8.9",), ("1e3",), ("NA",), ("１２",),
                                  ("99999999999999999999",), ("12\n",)], "t string")
    assert [r[0] for r in nums.select(parse_long("t")).collect()] == [12, 7, None, None, None, None, None, None]
    assert [r[0] for r in nums.select(parse_double("t")).collect()] == [
        12.0, 7.0, 8.9, 1000.0, None, None, 1e20, None]


def test_one_huge_amount_leaves_the_other_stores_exact(spark):
    sales = spark.createDataFrame([(1, 1, "01/01/2021", 2.005, False), (2, 1, "01/01/2021", 1e30, False)],
                                  "store long, dept int, date string, weekly_sales double, is_holiday boolean")
    found = {r.store: r.avg_sales for r in stores.store_average_sales(sales).collect()}
    assert found == {1: 2.01, 2: 1e30}
