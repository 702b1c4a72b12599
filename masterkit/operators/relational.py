"""Keyed joins, per-key reductions and set operations.

Reductions use ``groupBy`` with ``min_by``/``max_by`` over structs rather than windows: the aggregate runs
partially on the map side, so a key that holds a third of all rows still leaves each task one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterkit.operators.keys import KeyPart, key_condition, key_names, with_key_columns
from masterkit.session import checkpoint_root


def _drop_keys(df: DataFrame, keys, prefix: str) -> DataFrame:
    return df.drop(*key_names(keys, prefix))


def flag_present(left: DataFrame, right: DataFrame, keys, found_col: str = "found", count_col: str | None = None) -> DataFrame:
    """Mark each left row found or not in ``right`` by key; optionally count the matching right rows.

    The right side is reduced to one row per key first, so the join never fans out.
    """
    lk = with_key_columns(left, keys, "_k")
    rk = (
        with_key_columns(right, keys, "_r")
        .groupBy(*key_names(keys, "_r"))
        .agg(F.count(F.lit(1)).alias("_matches"))
    )
    for k, name in zip(keys, key_names(keys, "_r")):
        if not k.null_safe:
            rk = rk.where(F.col(name).isNotNull())
    joined = lk.join(rk, key_condition(lk, rk, keys), "left")
    out = joined.withColumn(found_col, F.col("_matches").isNotNull())
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col("_matches"), F.lit(0)).cast("long"))
    return out.drop("_matches", *key_names(keys, "_k"), *key_names(keys, "_r"))


def rows_for_keys(df: DataFrame, keys_df: DataFrame, keys, anti: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs (or, with ``anti``, does not occur) in ``keys_df``; NULL matches NULL per key part."""
    lk = with_key_columns(df, keys, "_k")
    rk = with_key_columns(keys_df, keys, "_r").select(*key_names(keys, "_r"))
    out = lk.join(rk, key_condition(lk, rk, keys), "left_anti" if anti else "left_semi")
    return _drop_keys(out, keys, "_k")


def new_rows_only(incoming: DataFrame, existing: DataFrame, keys) -> DataFrame:
    """Incoming rows whose key is not yet in ``existing`` (``DELETE ... JOIN`` as an anti-join)."""
    return rows_for_keys(incoming, existing, keys, anti=True)


def one_row_per_key(df: DataFrame, keys, order_by: list[str], count_col: str | None = None) -> DataFrame:
    """One row per key: the row first in ``order_by`` order, all columns from that row. NULL keys form one group."""
    cols = df.columns
    kd = with_key_columns(df, keys, "_k")
    aggs = [F.min_by(F.struct(*cols), F.struct(*[F.col(c) for c in order_by])).alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = kd.groupBy(*key_names(keys, "_k")).agg(*aggs)
    return out.select("_row.*", *([count_col] if count_col else []))


def distinct_rows(df: DataFrame, cols: list[str], collation: str | None = None, count_col: str | None = None) -> DataFrame:
    """Distinct rows over ``cols``; with a collation, text that compares equal counts once and the least spelling is kept."""
    if collation is None:
        grouped = df.groupBy(*cols)
        return grouped.agg(F.count(F.lit(1)).alias(count_col)) if count_col else df.select(*cols).distinct()
    keys = [KeyPart(c, collation) for c in cols]
    kd = with_key_columns(df, keys, "_k")
    aggs = [F.min(F.struct(*cols)).alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = kd.groupBy(*key_names(keys, "_k")).agg(*aggs)
    return out.select("_row.*", *([count_col] if count_col else []))


def concat_distinct(
    df: DataFrame, keys: list[str], col: str, sep: str = ", ", max_len: int | None = 884, out_col: str | None = None
) -> DataFrame:
    """Per key, the distinct non-NULL values of ``col`` in ascending binary order, joined by ``sep``, cut to ``max_len``.

    Also returns ``<out>_count`` (distinct values before cutting) and ``<out>_truncated``. Values are made distinct
    by a shuffle on (key, value) first, so a key's set is built from already-distinct rows.
    """
    out_col = out_col or col
    pairs = df.select(*keys, col).where(F.col(col).isNotNull()).distinct()
    grouped = pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(col)).alias("_vals"))
    joined = F.array_join("_vals", sep)
    cut = F.substring(joined, 1, max_len) if max_len else joined
    return grouped.select(
        *keys,
        cut.alias(out_col),
        F.size("_vals").cast("int").alias(f"{out_col}_count"),
        ((F.length(joined) > F.lit(max_len)) if max_len else F.lit(False)).alias(f"{out_col}_truncated"),
    )


def as_spelt(c: str) -> Column:
    """The text of a column without its collation: equal only to the same characters."""
    return F.collate(F.col(c), "UTF8_BINARY")


def lowest_per_key(df: DataFrame, key: Column, values: list[str], count_col: str = "_matches") -> DataFrame:
    """Per key, the lowest ``values`` tuple in plain text order (a NULL sorts after any text), and the number of rows.

    NULL keys are dropped. ``_low`` is a struct of ``values``. ``key`` is text; rows are reduced as it is spelt first, so that a
    collation compares each spelling, not each row.
    """
    ordered = F.struct(*[x for v in values for x in (F.col(v).isNull().alias(f"_null_{v}"), F.col(v).alias(v))])
    return (
        df.select(key.alias("_lk"), *values)
        .where(F.col("_lk").isNotNull())
        .groupBy(as_spelt("_lk").alias("_spelt"))
        .agg(F.first("_lk").alias("_lk"), F.min(ordered).alias("_ordered"), F.count(F.lit(1)).alias(count_col))
        .groupBy("_lk")
        .agg(F.min("_ordered").alias("_ordered"), F.sum(count_col).alias(count_col))
        .select("_lk", F.struct(*[F.col(f"_ordered.{v}").alias(v) for v in values]).alias("_low"), count_col)
    )


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    pairs_per_task: int | None = None,
    left_salt: list[str] | None = None,
    right_salt: list[str] | None = None,
) -> DataFrame:
    """Equi-join on one key column per side that stays balanced whichever side has many rows of a key.

    A key's work is its left rows times its right rows. Keys with more than ``pairs_per_task`` pairs (by default a shuffle
    partition's share of all pairs, at least a million) are split on both sides: the key's pairs form a grid whose cells hold
    about that many. A hash of ``left_salt`` gives each left row its line of the grid and a hash of ``right_salt`` each right row
    its column (default: all columns; rows that agree in them stay together); a row is copied along its line or column, so each
    pair is made in one cell. The grid is shaped to copy as few rows as possible.

    The broadcast table of split keys has at most one row for each shuffle partition with the default share. Other keys take a
    sort-merge join, so pairs land in the shuffle partitions of their key. NULL keys never match.

    Comparing text by a collation is slow, and the threads of a process take turns at it. So keys with one are compared once for
    each spelling: a left row then looks for the spellings that its key is equal to, and rows are joined by plain text.
    """
    if how not in ("left", "inner"):
        raise ValueError("skew_safe_join supports how='left' or 'inner'")
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    collation = getattr(left.schema[left_key].dataType, "collation", "UTF8_BINARY")

    def counts(df: DataFrame, key: str, name: str, n: str) -> DataFrame:
        spelt = F.col(key) if collation == "UTF8_BINARY" else as_spelt(key)
        return df.where(F.col(key).isNotNull()).groupBy(spelt.alias(name)).agg(F.count(F.lit(1)).cast("double").alias(n))

    if collation == "UTF8_BINARY":
        sizes = counts(left, left_key, "_hk", "_l").join(counts(right, right_key, "_hk", "_r"), "_hk")
    else:
        # Hashed, not sorted: sorting would compare each spelling many times. Stored, since four joins below use it.
        checkpoint_root(left.sparkSession)
        alike = counts(left, left_key, "_spelt", "_l").join(
            counts(right, right_key, "_alike", "_r").hint("shuffle_hash"), F.collate("_spelt", collation) == F.collate("_alike", collation)
        ).checkpoint()
        sizes = alike.groupBy(F.col("_alike").alias("_hk")).agg(F.sum("_l").alias("_l"), F.max("_r").alias("_r"))
        left = left.join(alike.select("_spelt", "_alike"), as_spelt(left_key) == F.col("_spelt"), how).drop("_spelt")
        right = right.withColumn("_as_spelt", as_spelt(right_key))
        left_key, right_key = "_alike", "_as_spelt"
    sizes = sizes.withColumn("_pairs", F.col("_l") * F.col("_r"))
    if pairs_per_task is None:
        share = F.greatest(F.coalesce(sizes.agg(F.sum("_pairs") / parts).scalar(), F.lit(0.0)), F.lit(1e6))
    else:
        share = F.lit(float(pairs_per_task))
    split = sizes.where(F.col("_pairs") > share).withColumn("_cells", F.col("_pairs") / share)
    columns = F.least(F.ceil(F.sqrt(F.col("_cells") * F.col("_r") / F.col("_l"))), F.ceil("_cells"), F.col("_r"))
    split = split.withColumn("_columns", columns.cast("int")).withColumn("_lines", F.ceil(F.col("_cells") / F.col("_columns")).cast("int"))
    hot = F.broadcast(split.select("_hk", "_lines", "_columns"))

    def cell(df: DataFrame, key: str, salt: list[str] | None, own: str, other: str) -> DataFrame:
        """Rows of split keys with their place on their own side, once for each place on the other side."""
        place = F.pmod(F.xxhash64(*(salt or df.columns)), F.col(own)).cast("int")
        placed = df.join(hot, df[key] == hot["_hk"]).withColumn(f"{own}_at", place)
        return placed.withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("_hk", "_lines", "_columns")

    left_hot, right_hot = cell(left, left_key, left_salt, "_lines", "_columns"), cell(right, right_key, right_salt, "_columns", "_lines")
    same_cell = (left_hot["_lines_at"] == right_hot["_lines_at"]) & (left_hot["_columns_at"] == right_hot["_columns_at"])
    hot_joined = left_hot.join(right_hot.hint("merge"), (left_hot[left_key] == right_hot[right_key]) & same_cell).drop("_lines_at", "_columns_at")

    left_cold = left.join(hot, left[left_key] == hot["_hk"], "left_anti")
    # The join multiplies rows, so its output must be spread by key over the shuffle partitions: broadcasting the
    # many side would leave every pair in the partitions of the one side's scan (a single task for a small file).
    right_cold = right.join(hot, right[right_key] == hot["_hk"], "left_anti").hint("merge")
    cold_joined = left_cold.join(right_cold, left_cold[left_key] == right_cold[right_key], how)
    return cold_joined.unionByName(hot_joined).drop("_alike", "_as_spelt")


def overwrite_from(df: DataFrame, source: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """On a key match, overwrite ``cols`` from ``source`` (NULLs included); unmatched rows keep their values.

    A key with several rows in ``source`` gives the least of them, so no row of ``df`` is repeated.
    """
    source = source.groupBy(*keys).agg(F.min(F.struct(*cols)).alias("_v")).select(*keys, "_v.*")
    src = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[F.col(c).alias(f"_v_{c}") for c in cols]).withColumn(
        "_hit", F.lit(True)
    )
    cond = reduce(lambda a, b: a & b, [df[k] == src[f"_s_{k}"] for k in keys])
    joined = df.join(src, cond, "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        *[F.when(hit, F.col(f"_v_{c}")).otherwise(df[c]).alias(c) if c in cols else df[c] for c in df.columns]
    )


def remap_foreign_key(df: DataFrame, col: str, crosswalk: DataFrame, new_col: str = "new_id", old_col: str = "old_id",
                      mapped_col: str | None = None) -> DataFrame:
    """Replace ``col`` through the crosswalk once: the lowest new id per old id; unmapped ids stay."""
    lowest = crosswalk.groupBy(F.col(old_col).alias("_old")).agg(F.min(new_col).alias("_new"))
    joined = df.join(lowest, df[col] == lowest["_old"], "left")
    out = joined.withColumn("_mapped", F.col("_new").isNotNull()).withColumn(col, F.coalesce(F.col("_new"), df[col]))
    if mapped_col:
        out = out.withColumnRenamed("_mapped", mapped_col)
    return out.drop("_old", "_new", "_mapped")


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, from a single union of one-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(lambda x, y: x.unionByName(y), parts)
