"""Keyed upserts and patches that keep ``id`` and ``created_at``.

Target rows and source rows are stacked and reduced by key in one aggregation: the target row, the last upsert
and the last patch per key (by an ordering struct). Every key then has at most one row from each role, so the next
state is a projection; only new keys go on to id assignment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.operators.ids import assign_ids, max_id
from masterkit.session import as_of_ts


def _struct_type(df: DataFrame, cols: list[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in cols])


def _differs(a: str, b: str, cols: list[str]) -> Column:
    return ~reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in cols])


def merge_by_key(
    target: DataFrame,
    key: str,
    data_cols: list[str],
    as_of: str,
    upserts: DataFrame | None = None,
    patches: DataFrame | None = None,
    patch_cols: list[str] | None = None,
    order_col: str = "_seq",
    id_col: str = "id",
    insert_from_patches: bool = False,
    source: DataFrame | None = None,
    patch_flag: str | None = None,
    id_floor: int = 0,
) -> DataFrame:
    """The next state of ``target`` after upserts and patches, applied in ``order_col`` order per key.

    * An upsert overwrites every data column of its key (NULLs included) or inserts the key.
    * A patch overwrites only ``patch_cols`` of a key that exists at that point (in the target, or created by an
      earlier upsert); for other keys it is ignored. Only the last upsert and the last patch matter: a patch after
      the last upsert is applied on top of it, one before it is overwritten.
    * ``id`` and ``created_at`` survive; inserted keys get ids above the target's greatest, in order of their first
      upsert, and ``created_at = as_of``. ``updated_at`` becomes ``as_of`` only when a value changed or the row is new.

    ``order_col`` must be comparable (a number or a struct) and present in both source frames. Rows with a NULL key
    are never applied. Instead of two frames, one ``source`` frame can carry both kinds, with the boolean column
    ``patch_flag`` marking patches; it is then scanned once. ``id_floor`` is the greatest id in use outside ``target``.
    """
    patch_cols = patch_cols or []
    tcols = target.columns
    t_type = _struct_type(target, tcols)
    u_type = _struct_type(target, data_cols)
    p_type = _struct_type(target, patch_cols) if patch_cols else None
    o_type = None
    for src in (upserts, patches, source):
        if src is not None:
            o_type = src.schema[order_col].dataType
    null = F.lit(None)

    parts = []
    t_row = F.struct(*[F.col(c) for c in tcols]).cast(t_type)
    o_null = null.cast(o_type) if o_type is not None else null.cast("int")
    parts.append(
        target.select(
            F.col(key).alias("_key"), t_row.alias("_t"), null.cast(u_type).alias("_u"), o_null.alias("_uo"),
            o_null.alias("_first"),
            *([null.cast(p_type).alias("_p"), o_null.alias("_po")] if p_type is not None else []),
        )
    )
    if upserts is not None:
        src = upserts.where(F.col(key).isNotNull())
        parts.append(
            src.select(
                F.col(key).cast(target.schema[key].dataType).alias("_key"), null.cast(t_type).alias("_t"),
                F.struct(*[F.col(c) for c in data_cols]).cast(u_type).alias("_u"), F.col(order_col).alias("_uo"),
                F.col(order_col).alias("_first"),
                *([null.cast(p_type).alias("_p"), o_null.alias("_po")] if p_type is not None else []),
            )
        )
    if patches is not None and p_type is not None:
        src = patches.where(F.col(key).isNotNull())
        parts.append(
            src.select(
                F.col(key).cast(target.schema[key].dataType).alias("_key"), null.cast(t_type).alias("_t"),
                null.cast(u_type).alias("_u"), o_null.alias("_uo"), o_null.alias("_first"),
                F.struct(*[F.col(c) for c in patch_cols]).cast(p_type).alias("_p"), F.col(order_col).alias("_po"),
            )
        )
    if source is not None:
        src = source.where(F.col(key).isNotNull())
        is_patch = F.col(patch_flag) if patch_flag else F.lit(False)
        order = F.col(order_col)
        parts.append(
            src.select(
                F.col(key).cast(target.schema[key].dataType).alias("_key"), null.cast(t_type).alias("_t"),
                F.when(~is_patch, F.struct(*[F.col(c) for c in data_cols]).cast(u_type)).alias("_u"),
                F.when(~is_patch, order).alias("_uo"), F.when(~is_patch, order).alias("_first"),
                *([F.when(is_patch, F.struct(*[F.col(c) for c in patch_cols]).cast(p_type)).alias("_p"),
                   F.when(is_patch, order).alias("_po")] if p_type is not None else []),
            )
        )
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    aggs = [
        F.first("_t", ignorenulls=True).alias("_t"),
        F.max_by("_u", "_uo").alias("_u"),
        F.max("_uo").alias("_uo"),
        F.min("_first").alias("_first"),
    ]
    if p_type is not None:
        aggs += [F.max_by("_p", "_po").alias("_p"), F.max("_po").alias("_po")]
    g = stacked.groupBy("_key").agg(*aggs)

    has_t, has_u = F.col("_t").isNotNull(), F.col("_u").isNotNull()
    present = has_t | has_u
    if p_type is not None and insert_from_patches:
        present = present | F.col("_p").isNotNull()
    g = g.where(present)

    if p_type is not None:
        apply_patch = F.col("_p").isNotNull() & (~has_u | (F.col("_po") > F.col("_uo")))
    else:
        apply_patch = F.lit(False)

    def value(c: str) -> Column:
        base = F.col(f"_u.{c}") if c in data_cols else None
        old = F.col(f"_t.{c}")
        v = F.when(has_u, base).otherwise(old) if base is not None else old
        if c in patch_cols:
            v = F.when(apply_patch, F.col(f"_p.{c}")).otherwise(v)
        return v

    data = {c: value(c) for c in tcols if c not in (id_col, "created_at", "updated_at")}
    if key in data:
        data[key] = F.col("_key")
    shaped = g.select(
        F.col(f"_t.{id_col}").alias(id_col) if id_col in tcols else F.lit(None).alias(id_col),
        *[v.alias(c) for c, v in data.items()],
        F.col("_t").alias("_t"),
        F.col("_first"),
    )
    compared = [c for c in data if c != key]
    changed = F.col("_t").isNull() | ~reduce(
        lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_t.{c}")) for c in compared]
    )
    shaped = shaped.withColumns(
        {
            "created_at": F.coalesce(F.col("_t.created_at"), as_of_ts(as_of)),
            "updated_at": F.when(changed, as_of_ts(as_of)).otherwise(F.col("_t.updated_at")),
            "_existing": F.col("_t").isNotNull(),
        }
    ).select(*tcols, "_existing", "_first")
    # Materialise the per-key result once: existing keys and new keys both come from it, so the aggregation
    # over target and source is not run a second time for the id assignment.
    shaped = shaped.checkpoint(eager=True)
    existing = shaped.where(F.col("_existing")).select(*tcols)
    new = shaped.where(~F.col("_existing"))
    start = max(max_id((target, id_col)), id_floor)
    new_ids = assign_ids(new.drop(id_col, "_existing"), [F.col("_first"), F.col(key)], start, id_col).select(*tcols)
    return existing.unionByName(new_ids)
