"""Profiling raw text columns and suggesting types, and auditing text encodings.

The profile is one aggregation over the scan (a handful of aggregates per column), reshaped into one row per column.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.session import ship_with_tasks

from masterkit.functions.scalars import try_cast

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Date-shaped text: d/d/20yy or 20yy/d/d, with '/' or '-' and one- or two-digit day and month.
_DATE_LIKE = [r"^[0-9]{1,2}[-/][0-9]{1,2}[-/]20[0-9]{2}$", r"^20[0-9]{2}[-/][0-9]{1,2}[-/][0-9]{1,2}$"]
INT_LIMIT = 2147483647


def profile_columns(df: DataFrame, exactness: bool = False) -> DataFrame:
    """One row per column: all_null, is_numeric, is_whole, max_value, max_length, date_like, in schema order.

    Values are a column's non-NULL, non-empty text; number tests trim surrounding whitespace. The frame is unpivoted
    into (column, value) rows and aggregated per column, so a file with hundreds of columns is still a narrow
    aggregation, reduced map-side to one row per column and task.

    With ``exactness``, four more columns say whether a narrower Spark type would keep the text exactly:
    ``canonical_integers`` (no leading zeros, signs or exponents), ``plain_decimals`` (digits with an optional
    fraction), ``integer_digits`` and ``max_scale``.
    """
    names = df.columns
    as_text = df.select(*[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(names)])
    cells = as_text.unpivot([], [f"c{i}" for i in range(len(names))], "_col", "raw")
    raw = F.col("raw")
    value = F.when(raw != "", raw)
    trimmed = F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
    is_num = trimmed.rlike(_NUMBER)
    as_double = try_cast(F.when(is_num, trimmed), "double")
    whole = as_double == F.floor(as_double)
    date_like = F.lit(False)
    for p in _DATE_LIKE:
        date_like = date_like | value.rlike(p)
    aggs = [
        F.count(value).alias("_n"),
        F.coalesce(F.bool_and(F.when(value.isNotNull(), is_num)), F.lit(False)).alias("_num"),
        F.coalesce(F.bool_and(F.when(value.isNotNull(), is_num & whole)), F.lit(False)).alias("_whole"),
        F.max(as_double).alias("_max"),
        F.max(F.length(raw)).cast("int").alias("max_length"),
        F.coalesce(F.bool_or(date_like), F.lit(False)).alias("date_like"),
    ]
    extra = []
    if exactness:
        int_part = F.regexp_extract(trimmed, r"^-?([0-9]+)", 1)
        frac_part = F.regexp_extract(trimmed, r"\.([0-9]+)$", 1)
        aggs += [
            F.coalesce(F.bool_and(F.when(value.isNotNull(), trimmed.rlike(r"^-?(0|[1-9][0-9]*)$"))), F.lit(False)).alias("_cint"),
            F.coalesce(F.bool_and(F.when(value.isNotNull(), trimmed.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"))), F.lit(False)).alias("_pdec"),
            F.max(F.when(value.isNotNull(), F.length(int_part))).cast("int").alias("integer_digits"),
            F.max(F.when(value.isNotNull(), F.length(frac_part))).cast("int").alias("max_scale"),
        ]
        extra = [(F.col("_cint") & (F.col("_n") > 0)).alias("canonical_integers"),
                 (F.col("_pdec") & (F.col("_n") > 0)).alias("plain_decimals"), "integer_digits", "max_scale"]
    per_col = cells.groupBy("_col").agg(*aggs)
    position = (F.regexp_extract("_col", r"^c([0-9]+)$", 1).cast("int") + 1).alias("position")
    has_values = F.col("_n") > 0
    return per_col.select(
        F.element_at(F.array(*[F.lit(c) for c in names]), position).alias("column_name"),
        position,
        (~has_values).alias("all_null"),
        (F.col("_num") & has_values).alias("is_numeric"),
        (F.col("_whole") & has_values).alias("is_whole"),
        F.when(F.col("_num") & has_values, F.col("_max")).alias("max_value"),
        "max_length",
        "date_like",
        *extra,
    ).orderBy("position")


def infer_column_types(profile: DataFrame, varchar_factor: int = 1) -> DataFrame:
    """Suggested SQL type per profiled column, plus a Spark type that holds every observed value without loss.

    Rules in order: all NULL gives STRING; whole numbers give INT below 2147483647, else BIGINT; fractions give
    DECIMAL(d+3,3) with d the digits before the point of the maximum; any date-shaped value gives DATE; otherwise
    VARCHAR(max length x factor). The Spark type only narrows when the text survives exactly: canonical integers
    become int or bigint, plain decimals a decimal of the observed precision and scale, everything else string
    (always string when the profile was made without ``exactness``).
    """
    mv = F.col("max_value")
    int_digits = F.length(F.regexp_replace(F.format_number(F.floor(F.abs(mv)), 0), ",", ""))
    suggested = (
        F.when(F.col("all_null"), F.lit("STRING"))
        .when(F.col("is_numeric") & F.col("is_whole"), F.when(mv < INT_LIMIT, F.lit("INT")).otherwise(F.lit("BIGINT")))
        .when(F.col("is_numeric"), F.format_string("DECIMAL(%d,3)", int_digits + 3))
        .when(F.col("date_like"), F.lit("DATE"))
        .otherwise(F.format_string("VARCHAR(%d)", F.coalesce(F.col("max_length"), F.lit(0)) * F.lit(varchar_factor)))
    )
    if "canonical_integers" not in profile.columns:
        return profile.select("column_name", suggested.alias("suggested_type"), F.lit("string").alias("spark_type"))
    digits, scale = F.col("integer_digits"), F.coalesce(F.col("max_scale"), F.lit(0))
    exact_int = F.coalesce(F.col("canonical_integers"), F.lit(False))
    exact_dec = F.coalesce(F.col("plain_decimals"), F.lit(False)) & (digits + scale <= 38)
    spark_type = (
        F.when(exact_int & (digits <= 9), F.lit("int"))
        .when(exact_int & (digits <= 18), F.lit("bigint"))
        .when(exact_dec & (scale > 0), F.format_string("decimal(%d,%d)", digits + scale, scale))
        .when(exact_dec, F.format_string("decimal(%d,0)", digits))
        .otherwise(F.lit("string"))
    )
    return profile.select("column_name", suggested.alias("suggested_type"), spark_type.alias("spark_type"))
