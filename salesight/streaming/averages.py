"""Each store's average weekly sales, kept current while records are keyed in.

A micro-batch adds its records to the sales table and corrects the averages by their
amounts alone: history is summed once, at the start. All that a batch writes takes effect
with one commit, which also notes the batch's number. A batch that Spark repeats after a
crash is thus known as a whole or not at all. The ids taken in are kept in a table, so a
record counts once, however late and however often it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.feed import SALES_COLUMNS, distinct_records, type_records
from ..operators.stores import added_sums, average_of_sums, store_sums
from ..operators.weekly import exact_weekly_totals
from ..plans.maintenance import SALES_TABLE
from ..plans.warehouse import Change, Warehouse
from .feed import _start

RECORDS_TABLE = "streamed_records"
QUARANTINE_TABLE = "rejected_records"
WEEKS_TABLE = "store_weeks_with_sales"
SUMS_TABLE = "store_sales_sums"
AVERAGES_TABLE = "live_store_averages"

RECORDS = T.StructType().add("record_id", "long").add("arrived", "date").add("store", "long").add("accepted", "boolean")
QUARANTINE = T.StructType().add("record_id", "long").add("received_at", "timestamp").add("line", "string")
WEEKS = T.StructType().add("store", "long").add("date", "string")


def sum_history(change: Change) -> tuple[DataFrame, DataFrame]:
    """Sum the whole sales table; returns each store's sums and the store-weeks that have sales."""
    weekly = exact_weekly_totals(change.read(SALES_TABLE))
    records = change.read(RECORDS_TABLE).where("accepted").groupBy("store").agg(F.count(F.lit(1)).alias("records"))
    sums = store_sums(weekly).join(records.withColumnRenamed("store", "by"), F.col("store").eqNullSafe(F.col("by")), "left")
    return (change.replace(SUMS_TABLE, sums.drop("by").withColumn("records", F.coalesce("records", F.lit(0)))),
            change.replace(WEEKS_TABLE, weekly.where("total_sales is not null").select("store", "date")))


def publish_averages(change: Change, sums: DataFrame) -> None:
    change.replace(AVERAGES_TABLE, average_of_sums(added_sums(sums, "records"), F.col("records").alias("streamed_records")))


def take_in(change: Change, batch: DataFrame) -> None:
    """Add a batch of typed records to the sales and to all that is kept about them."""
    tables = change.seen["tables"]
    if tables[SUMS_TABLE]["since"] == tables[SALES_TABLE]["since"]:
        change.read(SALES_TABLE)  # The commit fails if another job changes it before.
        sums, weeks = change.read(SUMS_TABLE), change.read(WEEKS_TABLE)
    else:
        # Another job has changed the sales since the last batch.
        sums, weeks = sum_history(change)
    arrived = F.to_date("received_at")
    first, last = batch.agg(F.min(arrived), F.max(arrived)).first()
    # Copies of a record arrive with the time of the first, so other days need no look.
    known = change.read(RECORDS_TABLE).where(F.col("arrived").between(first, last)).select("record_id")
    fresh = distinct_records(batch).join(known, "record_id", "left_anti")
    change.append(RECORDS_TABLE, fresh.select("record_id", arrived, "store", "accepted"))
    sales = change.append(SALES_TABLE, fresh.where("accepted").select(*SALES_COLUMNS))
    change.append(QUARANTINE_TABLE, fresh.where("not accepted").select("record_id", "received_at", "line"))

    weekly = exact_weekly_totals(sales)
    new_weeks = change.append(WEEKS_TABLE, weekly.select("store", "date").join(weeks, ["store", "date"], "left_anti"))
    parts = store_sums(weekly).drop("weeks").join(
        new_weeks.groupBy("store").agg(F.count(F.lit(1)).alias("weeks")), "store", "left").join(
        sales.groupBy("store").agg(F.count(F.lit(1)).alias("records")), "store")
    added = change.append(SUMS_TABLE, parts.withColumn("weeks", F.coalesce("weeks", F.lit(0))).select(*sums.columns))
    publish_averages(change, sums.union(added))


def start_live_averages(feed_stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Stream keyed-in records into the warehouse's sales and keep ``live_store_averages`` current.

    That table has store, avg_sales and streamed_records. Rejected records go to
    ``rejected_records``. Sales that other jobs load meanwhile are summed anew with the next batch.
    """
    warehouse.create(RECORDS_TABLE, RECORDS)
    warehouse.create(QUARANTINE_TABLE, QUARANTINE)
    if not warehouse.exists(AVERAGES_TABLE):
        warehouse.update(lambda change: publish_averages(change, sum_history(change)[0]))

    def write(batch: DataFrame, number: int) -> None:
        if warehouse.latest()[1]["marks"].get(checkpoint, -1) >= number:
            return
        batch.persist()
        try:
            warehouse.update(lambda change: (take_in(change, batch), change.mark(checkpoint, number)))
        finally:
            batch.unpersist()

    return _start(type_records(feed_stream), write, checkpoint, "live_store_averages", available_now)
