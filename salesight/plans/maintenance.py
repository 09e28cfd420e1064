"""Jobs that change warehouse tables: loads, appends, removals, rewrites and the
start-up reload, plus the ad-hoc SELECT entry point.

Every job is a distributed write: rows go from executors to storage and only
counts come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse_week_date, restored_week
from ..operators.accounts import accounts_after, new_account_rows, remaining_accounts, request_outcomes
from ..operators.cleaning import cleaned_sales, judged_sales
from ..operators.feed import entry_sources, record_outcomes, traced_records
from ..operators.quality import deduplicate_sales, table_counts
from ..operators.stores import merged_stores
from ..schemas import ACCOUNTS, FEATURES, SALES, STORES
from ..session import new_run_id
from ..sources.landing import scan_features_file, scan_sales_file, scan_stores_file
from .warehouse import Change, Warehouse

SALES_TABLE = "sales"
FEATURES_TABLE = "features"
STORES_TABLE = "stores"
ACCOUNTS_TABLE = "accounts"
STORE_CHANGES_TABLE = "store_changes"
APPLIED_RECORDS_TABLE = "applied_records"


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def add_accounts(requests: DataFrame, warehouse: Warehouse, table: str = ACCOUNTS_TABLE) -> DataFrame:
    """Append every request whose credential was typed the same twice, as a
    non-administrator, and return each request's outcome (request_id, login,
    accepted). Rejected requests are the rows with accepted false."""
    outcomes = request_outcomes(requests)
    warehouse.append(table, conform(new_account_rows(outcomes), ACCOUNTS))
    return outcomes.select("request_id", "login", "accepted")


def delete_accounts(removals: DataFrame, warehouse: Warehouse, table: str = ACCOUNTS_TABLE) -> DataFrame:
    """Rewrite the accounts table without every row of a requested login.

    The old table stays readable until the new version is complete; column
    order is kept. Accounts added by another job meanwhile are not lost: the removal
    is then worked out again. Returns the table after it.
    """
    warehouse.update(lambda change: change.replace(table, remaining_accounts(change.read(table), removals)))
    return warehouse.read(table)


def append_sales_file(lines: DataFrame, warehouse: Warehouse, table: str = SALES_TABLE) -> DataFrame:
    """Bulk-append the parsed rows of landed sales files; the lines are only read.

    Nothing is deduplicated, so running it twice appends the rows twice.
    Returns the sales table after the append.
    """
    rows = scan_sales_file(lines).drop("file", "line_no")
    warehouse.append(table, conform(rows, SALES))
    return warehouse.read(table)


def append_sales_records(feed: DataFrame, warehouse: Warehouse, table: str = SALES_TABLE,
                         ledger: str = APPLIED_RECORDS_TABLE) -> DataFrame:
    """Type keyed-in record lines, append the accepted ones, return every outcome.

    A record id is appended exactly once, also across runs. The ledger table takes the
    accepted records first, and the sales table gets its rows from there: a run that broke
    off in between is finished by the next one.
    """
    outcomes = record_outcomes(feed)
    warehouse.create(ledger, LEDGER)
    finish_record_batches(warehouse, table, ledger)
    fresh = (outcomes.where(F.col("accepted"))
             .join(warehouse.read(ledger).select("record_id"), "record_id", "left_anti")
             .withColumn("batch", F.lit(new_run_id())))
    warehouse.append(ledger, conform(fresh, LEDGER))
    finish_record_batches(warehouse, table, ledger)
    return outcomes


LEDGER = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("batch", T.StringType()), *SALES.fields])


def finish_record_batches(warehouse: Warehouse, table: str = SALES_TABLE, ledger: str = APPLIED_RECORDS_TABLE) -> None:
    """Append the ledger's batches that the sales table has not got as a whole."""
    finished = f"{ledger}_finished"
    warehouse.create(finished, T.StructType([T.StructField("batch", T.StringType())]))
    records = warehouse.read(ledger)
    # One batch per run that is under way or broke off.
    for (batch,) in records.select("batch").distinct().join(warehouse.read(finished), "batch", "left_anti").collect():
        warehouse.append_batch(table, conform(records.where(F.col("batch") == batch), SALES), batch)
        warehouse.append(finished, warehouse.spark.createDataFrame([(batch,)], "batch string"))


def deduplicate_sales_table(warehouse: Warehouse, table: str = SALES_TABLE) -> DataFrame:
    """Rewrite the sales table with exact repeated rows collapsed to one copy.

    The distinct rows are written as a new version first; the table switches to
    it only when complete. Idempotent. Unfinished record batches are finished before.
    """
    if warehouse.exists(APPLIED_RECORDS_TABLE):
        finish_record_batches(warehouse, table)
    warehouse.update(lambda change: change.replace(table, deduplicate_sales(change.read(table))))
    return warehouse.read(table)


def drop_tables(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Remove tables with their stored data; return table_name, existed and rows_removed.

    Letter case and repeated names don't matter, and a table that is not there is no error.
    """
    wanted = sorted({name.lower() for name in names})
    present = {name: warehouse.read(name) for name in wanted if warehouse.exists(name)}
    counts = dict(map(tuple, table_counts(present).collect())) if present else {}
    warehouse.drop(*present)
    return warehouse.spark.createDataFrame([(name, name in present, counts.get(name)) for name in wanted],
                                           "table_name string, existed boolean, rows_removed long")


def merge_store_master(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Bring the store master up to date from delivered store files.

    Returns every store with its new type and size and how it changed; the same rows are
    kept as table ``store_changes``. Merging the same files again changes nothing.
    """
    def merge(change: Change) -> None:
        merged = change.replace(STORE_CHANGES_TABLE, merged_stores(change.read(STORES_TABLE), lines))
        change.replace(STORES_TABLE, merged.drop("change"))

    warehouse.update(merge)
    return warehouse.read(STORE_CHANGES_TABLE)


def reload_tables(lines: DataFrame, warehouse: Warehouse, admin_token: str,
                  admin_login: str = "admin") -> DataFrame:
    """Start-up reload: rebuild sales, features, stores and accounts from the
    landed files and one seeded administrator; return their row counts.

    Every source is read and every new version written before one commit switches
    all tables, so a bad input or a crash leaves the four tables as they were. Earlier
    appends are discarded and a rerun gives the same tables.
    """
    spark = warehouse.spark
    admin = spark.createDataFrame([(admin_login, admin_token, True)], ACCOUNTS)
    new = {
        SALES_TABLE: conform(scan_sales_file(lines), SALES),
        FEATURES_TABLE: conform(scan_features_file(lines), FEATURES),
        STORES_TABLE: conform(scan_stores_file(lines), STORES),
        ACCOUNTS_TABLE: admin,
    }
    warehouse.update(lambda change: [change.replace(name, df) for name, df in new.items()])
    return table_counts({name: warehouse.read(name) for name in new})


def replay_account_changes(requests: DataFrame, removals: DataFrame, warehouse: Warehouse,
                           table: str = ACCOUNTS_TABLE) -> DataFrame:
    """Apply additions and removals in the order of their times; return the accounts after them."""
    warehouse.update(lambda change: change.replace(
        table, conform(accounts_after(change.read(table), requests, removals), ACCOUNTS)))
    return warehouse.read(table)


def restore_sales_weeks(warehouse: Warehouse) -> DataFrame:
    """Rewrite the week texts of sales and covariates that can be read as a Friday.

    Texts that cannot are listed in ``unrestored_weeks`` with their row counts. Returns the
    sales table after the rewrite; a second run changes nothing.
    """
    def restore(change: Change) -> None:
        left = []
        for table in (SALES_TABLE, FEATURES_TABLE):
            rows = change.replace(table, change.read(table).withColumn("date", restored_week("date")))
            left.append(rows.where(F.col("date").isNotNull() & parse_week_date("date").isNull())
                        .groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit(table).alias("table_name"), "date", "rows"))
        change.replace("unrestored_weeks", left[0].union(left[1]))

    warehouse.update(restore)
    return warehouse.read(SALES_TABLE)


def clean_sales_history(warehouse: Warehouse) -> DataFrame:
    """Rewrite the sales table as the reports should read it and return it.

    Rows that no report can use go to ``set_aside_sales`` with the reason; amounts that were
    corrected are listed in ``corrected_amounts`` with their old value. The old table stays
    readable until all three are complete.
    """
    def clean(change: Change) -> None:
        sales = change.read(SALES_TABLE)
        change.replace("set_aside_sales", judged_sales(sales).where("reason is not null"))
        # The new files also hold the old amounts, which the sales table doesn't show.
        cleaned = change.replace(SALES_TABLE, conform(cleaned_sales(sales), CLEANED))
        change.point_to(SALES_TABLE, change.new[SALES_TABLE]["path"], SALES)
        change.replace("corrected_amounts", cleaned.where("keyed_sales is not null"))

    warehouse.update(clean)
    return warehouse.read(SALES_TABLE)


CLEANED = T.StructType([*SALES.fields, T.StructField("keyed_sales", T.DoubleType())])


def trace_feed_entries(feed: DataFrame, entries: DataFrame, accounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keyed-in records per login and terminal: rejected ones, mainly why, and those keyed without permission.

    Rejected records are written to ``rejected_records`` with where they came from, to be keyed again.
    """
    traced = traced_records(feed, entries)
    warehouse.replace("rejected_records", traced.where("reason is not null"))
    return entry_sources(traced, accounts)


#: Parts of a plan that run code of the caller's choice on the cluster.
FOREIGN_CODE = ("CallMethodViaReflection", "ScriptTransformation")


def adhoc_select(spark: SparkSession, statement: str, args: dict | None = None) -> DataFrame:
    """Run a caller's query over the catalog and return its rows as a DataFrame.

    The text stands as a subquery, where Spark's grammar admits queries only, so no DDL or
    DML can run through this door; nor can queries that call Java methods or scripts.
    Values are passed as bound parameters, never spliced into the text. The result is
    lazy: the caller decides how many rows to fetch.
    """
    try:
        rows = spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=args or None)
    except ParseException as error:
        raise ValueError("only a single SELECT statement is allowed") from error
    plan = rows._jdf.queryExecution().analyzed().toJSON()
    if any(f'.{name}"' in plan for name in FOREIGN_CODE):
        raise ValueError("a SELECT statement may not call Java methods or scripts")
    return rows
