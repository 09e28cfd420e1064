"""Session settings and shared-storage helpers.

The library never creates a session on its own inside a job: every operator takes
DataFrames and returns DataFrames. ``build_session`` exists for command-line use
and tests, and pins the settings the reports rely on (UTC, adaptive execution).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library is written against. Adaptive execution turns
# sort-merge joins into broadcast joins only after measuring the smaller side, so
# no operator needs an unchecked broadcast hint; skew-join splitting covers the
# online store, which holds a large share of all department rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "salesight",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or ``setCheckpointDir``). Jobs
    that cut lineage or keep streaming progress write below it, so it must be on
    storage every executor and a restarted driver can reach.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir appends a per-application folder; keep its parent so
            # that a restarted application finds the same streaming progress.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that checkpoint")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's checkpoint folder; one is set only where the session names none.

    On one machine that is ``fallback`` or else a new temporary folder. A cluster
    without the setting is an error, as its executors share no local folder.
    """
    try:
        return checkpoint_root(spark)
    except ValueError:
        if fallback is None:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise
            fallback = tempfile.mkdtemp(prefix="salesight-")
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")


def new_run_id() -> str:
    """A short unique id for versioned table folders and run-scoped names."""
    return uuid.uuid4().hex[:12]
