"""Helpers shared by the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masterkit.session import read_table, run_root
from masterkit.sources.store import TableStore


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_store(spark: SparkSession, job: str, store: TableStore | None = None) -> TableStore:
    """``store``, whose tables outlive the run; or else one in a new folder for this run of ``job``."""
    return store or TableStore(spark, run_root(spark, job))


def project(df: DataFrame, columns: str) -> DataFrame:
    """Select and cast to a ``name type, ...`` column list, in that order."""
    cols = []
    for part in columns.split(","):
        name, typ = part.strip().split(" ", 1)
        cols.append(df[name].cast(typ.strip()).alias(name))
    return df.select(*cols)
