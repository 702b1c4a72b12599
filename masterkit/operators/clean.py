"""Column-level cleaning of release frames: header names, dropping and renaming, schema conforming and value rules."""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.functions.scalars import blank_to_null, try_cast

GENERIC, PROVIDER = "generic", "provider"
# Text the provider layout appends to foreign-address headers; removed once, after punctuation is deleted.
PROVIDER_HEADER_SUFFIX = " If outside US"


def clean_name(name: str, style: str = GENERIC) -> str:
    """Normalise one raw header: trim, collapse whitespace, delete ``( ) .``, spaces (and ``;`` in generic style) to ``_``, lower-case."""
    s = re.sub(r"\s+", " ", name.strip())
    s = re.sub(r"[().]", "", s)
    if style == PROVIDER:
        s = s.replace(PROVIDER_HEADER_SUFFIX, "", 1)
    elif style == GENERIC:
        s = s.replace(";", "_")
    else:
        raise ValueError(f"unknown header style {style!r}")
    return s.replace(" ", "_").lower()


def clean_name_column(c: Column, style: str = GENERIC) -> Column:
    """The same normalisation as ``clean_name`` as a column expression, for tables of names."""
    s = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    s = F.regexp_replace(s, r"[().]", "")
    if style == PROVIDER:
        at = F.instr(s, PROVIDER_HEADER_SUFFIX)
        s = F.when(at > 0, F.concat(F.substring(s, F.lit(1), at - 1), F.substring(s, at + len(PROVIDER_HEADER_SUFFIX), 1 << 30))).otherwise(s)
    elif style == GENERIC:
        s = F.translate(s, ";", "_")
    else:
        raise ValueError(f"unknown header style {style!r}")
    return F.lower(F.translate(s, " ", "_"))


def clean_headers(df: DataFrame, style: str = GENERIC) -> DataFrame:
    """Rename every column by ``clean_name``; two raw names that clean to the same name are an error."""
    names = [clean_name(c, style) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"cleaned headers collide: {dupes}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str | Callable[[str], str]]) -> DataFrame:
    """Rename by exact raw name to a constant or to a callable's result."""
    renames = {}
    for old, new in mapping.items():
        if old in df.columns:
            renames[old] = new(old) if callable(new) else new
    return df.withColumnsRenamed(renames)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the listed columns; a name the frame does not have is an error."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*names)


def drop_columns_matching(df: DataFrame, patterns: list[str]) -> DataFrame:
    """Keep the columns no pattern finds (regular-expression search)."""
    compiled = [re.compile(p) for p in patterns]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not any(p.search(c) for p in compiled)])


def evolve_schema(
    df: DataFrame,
    add: list[tuple[str, str, int]] | None = None,
    change: dict[str, tuple[str, int | None]] | None = None,
) -> DataFrame:
    """Add NULL columns at positions and rename or resize others.

    ``add`` holds ``(name, type, position)`` with 0-based positions in the result; ``change`` maps an old name to
    ``(new name, width)``, where a width cuts text to that many characters (None keeps it).
    """
    change = change or {}
    cols: list[Column] = []
    for c in df.columns:
        if c in change:
            new, width = change[c]
            expr = F.substring(F.col(c), 1, width) if width else F.col(c)
            cols.append(expr.alias(new))
        else:
            cols.append(F.col(c))
    for name, typ, pos in sorted(add or [], key=lambda a: a[2]):
        cols.insert(pos, F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def project_with_defaults(
    df: DataFrame, mapping: dict[str, str], defaults: dict[str, Column] | None = None, constants: dict[str, Column] | None = None
) -> DataFrame:
    """Map old columns to a new layout (``new: old``), fill missing values from ``defaults``, set ``constants``."""
    defaults = defaults or {}
    cols = []
    for new, old in mapping.items():
        expr = F.col(old)
        if new in defaults:
            expr = F.coalesce(expr, defaults[new])
        cols.append(expr.alias(new))
    cols += [v.alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def conform_to_schema(
    df: DataFrame,
    schema: T.StructType,
    casts: dict[str, Callable[[Column], Column]] | None = None,
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Bind columns by name to ``schema``; returns (conformed rows, rejected cells).

    Columns of ``schema`` the input lacks are NULL; an input column the schema does not know (and ``keep`` does not
    list) is an error. A column casts with ``casts[name]`` when given, text columns go blank-to-NULL, others use
    ``try_cast``. A cast that turns non-blank text into NULL is a rejected cell: the source row plus
    ``failed_column``, one row per failing cell.
    """
    casts = casts or {}
    keep = keep or []
    known = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in known and c not in keep]
    if unknown:
        raise ValueError(f"columns unknown to the target schema: {unknown}")
    out, failed = [], []
    for f in schema.fields:
        if f.name not in df.columns:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        if f.name in casts:
            expr = casts[f.name](src)
        elif isinstance(f.dataType, T.StringType):
            expr = blank_to_null(src)
        else:
            expr = try_cast(src, f.dataType)
        out.append(expr.cast(f.dataType).alias(f.name))
        if isinstance(df.schema[f.name].dataType, T.StringType) and not isinstance(f.dataType, T.StringType):
            failed.append(F.when(blank_to_null(src).isNotNull() & expr.isNull(), F.lit(f.name)))
    conformed = df.select(*out, *[F.col(k) for k in keep if k not in known])
    if failed:
        rejects = df.withColumn("failed_column", F.explode(F.filter(F.array(*failed), lambda x: x.isNotNull())))
    else:
        rejects = df.withColumn("failed_column", F.lit(None).cast("string")).where(F.lit(False))
    return conformed, rejects


def apply_column_rules(df: DataFrame, rules: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One converter per column (its failures give NULL, so pass ``try_*`` expressions); other text columns get empty-to-NULL.

    Rules for columns the frame lacks are ignored.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in rules:
            cols.append(rules[f.name](c).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(blank_to_null(c, whitespace=False).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def apply_to_all_columns(df: DataFrame, fns: list[Callable[[Column], Column]]) -> DataFrame:
    """Run each function over every text column in turn; where a function gives NULL for a value, the value is kept."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            for fn in fns:
                c = F.coalesce(fn(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def transform_for_compare(df: DataFrame, rules: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per-side transforms applied before a delta compares; rules for absent columns are ignored."""
    return df.withColumns({c: fn(F.col(c)) for c, fn in rules.items() if c in df.columns})
