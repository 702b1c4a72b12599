"""Surrogate ids that continue above every id used so far (``AUTO_INCREMENT`` without a single writer).

A global ``row_number`` would pull every row into one task and ``monotonically_increasing_id`` alone depends on
the layout, so ids come from a range-partitioned, checkpointed frame: each row's position inside its partition
plus the number of rows in all earlier partitions. The only frame collected or broadcast has one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterkit.session import checkpoint_root


def max_id(*frames_and_cols: tuple[DataFrame, str]) -> int:
    """Greatest id over several (frame, column) pairs, or 0 when all are empty. One scalar reaches the driver."""
    best = 0
    for df, col in frames_and_cols:
        value = df.agg(F.max(col)).first()[0]
        if value is not None and value > best:
            best = int(value)
    return best


def assign_ids(
    df: DataFrame,
    order_by: list[str | Column],
    start_after: int,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Give every row a distinct id ``start_after + 1 ...`` consecutive in ``order_by`` order.

    ``order_by`` should be a total order; rows that tie get their ids in an arbitrary but fixed order. The
    range-partitioned frame is checkpointed before counting, because range bounds are sampled and a recomputed
    frame could place rows differently.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id_part", F.spark_partition_id())
        .withColumn("_id_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_id_part").agg(F.count(F.lit(1)).alias("_id_rows"))
    # One row per partition, so a single ordered window is small.
    earlier = Window.orderBy("_id_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_id_part", F.coalesce(F.sum("_id_rows").over(earlier), F.lit(0)).alias("_id_offset"))
    local = F.col("_id_mono") - F.shiftleft(F.col("_id_part").cast("long"), 33)
    out = ranged.join(F.broadcast(offsets), "_id_part").withColumn(
        id_col, (F.lit(int(start_after)) + F.col("_id_offset") + local + F.lit(1)).cast("long")
    )
    cols = [c for c in df.columns if c != id_col]
    return out.select(id_col, *cols)
