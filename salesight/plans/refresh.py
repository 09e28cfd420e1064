"""The weekly run: new files in, all reports out, in one commit.

Each landed file is taken in once; a ledger names those taken. Either the tables, the
quarantine, the ledger and the reports all move on, or none of them does, so a run that
broke off is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FEATURES, SALES
from ..sources.landing import (FEATURES_FILE_SUFFIX, SALES_FILE_SUFFIX, landing_parse_errors, scan_features_file,
                               scan_sales_file)
from .maintenance import FEATURES_TABLE, SALES_TABLE, conform
from .publish import write_reports
from .warehouse import Change, Warehouse

FILES_TABLE = "taken_files"
QUARANTINE_TABLE = "quarantined_lines"
SCORECARD_TABLE = "store_scorecard"
FILES = T.StructType([T.StructField("file", T.StringType())])
QUARANTINE = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType()),
                           T.StructField("line", T.StringType())])

#: Columns of the scorecard: the report that each comes from, and the report's column.
MEASURES = {
    "avg_sales": ("store_average_sales", "avg_sales"),
    "fuel_price_change": ("fuel_price_lift", "percent_change"),
    "temperature_change": ("temperature_lift", "percent_change"),
    "unemployment_change": ("unemployment_lift", "percent_change"),
    "holiday_change": ("holiday_lift", "percent_change"),
    "next_week_sales": ("next_week_forecast", "next_week_sales"),
}


def with_new_weeks(features: DataFrame, landed: DataFrame) -> DataFrame:
    """Covariates with the landed rows in place of all rows of the same store and week text."""
    weeks = landed.select("store", "date").distinct()
    return features.join(weeks, ["store", "date"], "left_anti").select(*landed.columns).union(landed)


def scorecard(reports: dict[str, DataFrame], new_sales: DataFrame) -> DataFrame:
    """Per store with sales: its rows among the new sales and its values of the main reports.

    All parts are stacked and grouped once, which takes one shuffle instead of a join each.
    """
    parts = [new_sales.groupBy("store").agg(F.count(F.lit(1)).alias("new_rows"))]
    parts += [reports[report].select("store", F.col(column).alias(name)) for name, (report, column) in MEASURES.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("store is not null")
    return stacked.groupBy("store").agg(F.coalesce(F.max("new_rows"), F.lit(0)).alias("new_rows"),
                                        *[F.max(name).alias(name) for name in MEASURES])


def weekly_refresh(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Take in landed sales and covariate files, publish all reports and return the scorecard.

    Sales are appended. A landed covariate row replaces all rows of its store and week text.
    Lines that do not parse go to the quarantine with their file and line number. Files
    taken in before are left out, so running again adds nothing.
    """
    warehouse.create(FILES_TABLE, FILES)
    warehouse.create(QUARANTINE_TABLE, QUARANTINE)

    def refresh(change: Change) -> None:
        wanted = F.col("file").endswith(SALES_FILE_SUFFIX) | F.col("file").endswith(FEATURES_FILE_SUFFIX)
        new = lines.where(wanted).join(change.read(FILES_TABLE), "file", "left_anti")
        bad = landing_parse_errors(new).select("line_id")
        good = new.join(bad, "line_id", "left_anti")
        sales = change.append(SALES_TABLE, conform(scan_sales_file(good), SALES))
        features = change.replace(FEATURES_TABLE, with_new_weeks(
            conform(change.read(FEATURES_TABLE), FEATURES), conform(scan_features_file(good), FEATURES)))
        change.append(QUARANTINE_TABLE, new.join(bad, "line_id", "left_semi").select("file", "line_no", "line"))
        change.append(FILES_TABLE, new.select("file").distinct())
        reports = write_reports(change.read(SALES_TABLE).select(*sales.columns).union(sales), features, change)
        change.replace(SCORECARD_TABLE, scorecard(reports, sales))

    warehouse.update(refresh)
    return warehouse.read(SCORECARD_TABLE)
