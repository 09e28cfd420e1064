"""Readers for the stored retail tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_TABLE = "dept_weekly"
FEATURES_TABLE = "store_features"
STORES_TABLE = "stores"
ACCOUNTS_TABLE = "accounts"
ACCOUNT_REQUESTS_TABLE = "account_requests"
ACCOUNT_REMOVALS_TABLE = "account_removals"
SALES_FEED_TABLE = "sales_feed"
LANDING_LINES_TABLE = "landing_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class TableSet:
    """Lazily opened tables under one folder.

    Each table is opened once and the same DataFrame is handed out afterwards, so
    every result computed from one ``TableSet`` sees the same file listing: one
    snapshot of the data even if new files land meanwhile.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.base_dir, name)
        return self._opened[name]

    @property
    def sales(self) -> DataFrame:
        return self[SALES_TABLE]

    @property
    def features(self) -> DataFrame:
        return self[FEATURES_TABLE]

    @property
    def stores(self) -> DataFrame:
        return self[STORES_TABLE]

    @property
    def accounts(self) -> DataFrame:
        return self[ACCOUNTS_TABLE]
