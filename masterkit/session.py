"""Session, storage and run-time helpers shared by every job.

Jobs never invent storage locations: lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``, and tables are written under a root the caller passes in (or, by default, a
fresh folder beneath that same shared checkpoint location).
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app: str = "masterkit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on: ANSI-safe parsing, UTC, AQE with skew handling."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint dir). Only a local-mode session
    without one gets a fresh private folder; a cluster session without one is a configuration error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running masterkit jobs")
        configured = tempfile.mkdtemp(prefix="masterkit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the tables one job run writes, beneath the shared checkpoint location."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return f"{root}/masterkit-runs/{name}-{uuid.uuid4().hex[:12]}"


def now_as_of() -> str:
    """The run timestamp, to the second, as text ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def as_of_ts(as_of: str) -> Column:
    """``NOW()`` for audit columns: the run timestamp as a zone-less timestamp literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    """``DATE(NOW())`` for effective dates."""
    return F.to_date(F.lit(as_of[:10]))


def as_of_midnight(as_of: str) -> Column:
    """The run date at midnight, as a timestamp."""
    return F.lit(as_of[:10] + " 00:00:00").cast("timestamp_ntz")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<root>/<name>.parquet``; projection and filters push into the scan."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value, so executors run them without the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
