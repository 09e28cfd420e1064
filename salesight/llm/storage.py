"""Intermediate tables on storage that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesight.session import ensure_checkpoint_dir, new_run_id


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the cluster's checkpoint folder and read it back.

    Later steps then start from complete files: a lost executor costs a reread, not
    a recomputation, and the planner knows the table's true size. The folder is new
    on each call and is left to the checkpoint folder's clean-up.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{label}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
