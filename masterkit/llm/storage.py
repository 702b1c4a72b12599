"""Intermediate tables on shared storage, and broadcasts behind a check of their size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterkit.session import checkpoint_root


def new_folder(spark, name: str) -> str:
    """A path not used before, beneath the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return a scan of it: later steps neither recompute it nor lose it
    with an executor, and read only the columns they use."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as ``row``, stored with a ``row_number`` that tells them apart, whatever ids they have."""
    return stored(df.select(F.monotonically_increasing_id().alias("row_number"), F.struct(*[df[c] for c in df.columns]).alias("row")), "numbered-rows")


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Hint a broadcast of ``df`` (narrow, stored rows) if it has at most ``max_rows`` rows; else leave it to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
