"""Writers for the table tiers and for downstream delivery."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def _render(c, data_type):
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return c.cast("string")


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text: numbers in decimal, timestamps as ISO ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    return df.select(*[_render(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def write_clean_csv(df: DataFrame, path: str) -> None:
    """UTF-8, comma-separated, with a header and every field quoted; values are written untrimmed."""
    (as_text(df).write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back what ``write_clean_csv`` wrote, honouring doubled quotes and embedded newlines."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, max_connections: int = 8,
               mode: str = "append", properties: dict | None = None) -> None:
    """Deliver rows to a relational database in batches, with at most ``max_connections`` concurrent writers."""
    props = {"batchsize": str(batch_size), "numPartitions": str(max_connections)}
    props.update(properties or {})
    df.write.jdbc(url, table, mode=mode, properties=props)


def copy_table(spark: SparkSession, src: str, dst: str) -> bool:
    """Copy a catalog table's schema and rows to ``dst``; if ``dst`` exists, log and change nothing."""
    if spark.catalog.tableExists(dst):
        log.warning("table %s exists; not copied", dst)
        return False
    spark.table(src).write.mode("errorifexists").saveAsTable(dst)
    return True


def publish_with_backup(spark: SparkSession, df: DataFrame, table: str, location: str) -> None:
    """Swap a rewritten table in for the live one, keeping the old one as ``deprecated_<table>``.

    The new rows are written completely first (as an external table at ``location``), then two renames swap the
    names. A run that stopped between the renames is finished on the next call before anything else happens.
    """
    db, _, name = table.rpartition(".")
    prefix = f"{db}." if db else ""
    staged, backup = f"{table}__next", f"{prefix}deprecated_{name}"
    exists = spark.catalog.tableExists
    if exists(staged) and not exists(table) and exists(backup):
        spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    if exists(staged) and exists(table):
        spark.sql(f"DROP TABLE {staged}")
    df.write.mode("errorifexists").option("path", location).saveAsTable(staged)
    if exists(table):
        if exists(backup):
            spark.sql(f"DROP TABLE {backup}")
        spark.sql(f"ALTER TABLE {table} RENAME TO {backup}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")


def _days(spark: SparkSession, path: str, day: str | None = None) -> list:
    """Snapshot days present under ``path`` (only ``day`` when given; partition pruning keeps that cheap)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return []
    if day is not None:
        df = df.where(F.col("snapshot_day") == F.to_date(F.lit(day)))
    return [r[0] for r in df.select("snapshot_day").distinct().collect()]


def archive_snapshot(spark: SparkSession, df: DataFrame, root: str, day: str) -> DataFrame:
    """Keep one snapshot of ``df`` per day under ``root``: the first run of a day wins; ``latest`` mirrors the newest day.

    Snapshots are partitioned by ``snapshot_day``. ``latest`` is rewritten only when the newest day has changed.
    Returns that day's rows.
    """
    snapshots, latest = f"{root}/snapshots", f"{root}/latest"
    if not _days(spark, snapshots, day):
        df.withColumn("snapshot_day", F.to_date(F.lit(day))).write.mode("append").partitionBy("snapshot_day").parquet(snapshots)
    all_days = spark.read.parquet(snapshots)
    newest = all_days.agg(F.max("snapshot_day")).first()[0]
    if newest not in _days(spark, latest):
        all_days.where(F.col("snapshot_day") == F.lit(newest)).write.mode("overwrite").parquet(latest)
    return all_days.where(F.col("snapshot_day") == F.to_date(F.lit(day)))


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
