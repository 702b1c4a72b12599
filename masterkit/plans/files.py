"""File-level jobs: clean delimited releases, load them into typed tables, write clean CSV, keep daily snapshots."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.functions.scalars import blank_to_null, normalize_date, normalize_datetime, parse_bool, parse_int
from masterkit.operators.clean import GENERIC, apply_column_rules, apply_to_all_columns, clean_headers, drop_columns, rename_columns
from masterkit.plans.common import run_store, source
from masterkit.session import as_of_ts, now_as_of
from masterkit.sources.readers import PANDAS_NULL_TOKENS, read_delimited
from masterkit.sources.sinks import archive_snapshot, read_clean_csv, write_clean_csv
from masterkit.sources.store import TableStore

CLEAN_CSV_COLUMNS = ["id", "productndc", "proprietaryname", "nonproprietaryname", "startmarketingdate", "created_at"]


def clean_files(spark: SparkSession, paths, out_path: str, sep: str = ",", encoding: str = "UTF-8",
                renames: dict | None = None, drops: list[str] | None = None, style: str = GENERIC,
                null_tokens=PANDAS_NULL_TOKENS, multiline: bool = True) -> DataFrame:
    """Read headered delimited files, drop and rename raw columns, clean the headers, blank empty values, and write
    clean CSV. Returns the clean rows as read back."""
    raw = read_delimited(spark, paths, sep, encoding, null_tokens, multiline).drop("_source_file", "_block")
    if drops:
        raw = drop_columns(raw, drops)
    if renames:
        raw = rename_columns(raw, renames)
    cleaned = clean_headers(raw, style)
    cleaned = cleaned.select(*[blank_to_null(f"`{c}`", whitespace=False).alias(c) for c in cleaned.columns])
    write_clean_csv(cleaned, out_path)
    return read_clean_csv(spark, out_path)


def typed_rules(schema: T.StructType) -> dict[str, Callable[[Column], Column]]:
    """Converters per target column: dates and timestamps as month/day/year or ISO text, integers via ``parse_int``, booleans
    via ``parse_bool``, decimals by cast; a failure gives NULL."""
    rules = {}
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.DateType):
            rules[f.name] = lambda c: normalize_date(c).try_cast("date")
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
            rules[f.name] = lambda c, t=t: parse_int(c).try_cast(t)
        elif isinstance(t, T.BooleanType):
            rules[f.name] = lambda c: F.coalesce(parse_bool(c), F.lit(False))
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            rules[f.name] = lambda c, t=t: normalize_datetime(c).try_cast(t)
        elif not isinstance(t, T.StringType):
            rules[f.name] = lambda c, t=t: c.try_cast(t)
    return rules


def load_typed(spark: SparkSession, paths, schema: T.StructType, as_of: str, sep: str = ",", multiline: bool = True,
               every_value: list[Callable[[Column], Column]] | None = None) -> DataFrame:
    """Load raw delimited release files into a typed table layout, binding by cleaned header name, with audit stamps.

    The functions ``every_value`` run over all text first. Columns of ``schema`` absent from the files are NULL; ``created_at``/``updated_at`` are the run timestamp.
    """
    raw = clean_headers(read_delimited(spark, paths, sep, multiline=multiline).drop("_source_file", "_block"))
    typed = apply_column_rules(apply_to_all_columns(raw, every_value or []), typed_rules(schema))
    cols = []
    for f in schema.fields:
        if f.name in ("created_at", "updated_at"):
            cols.append(as_of_ts(as_of).alias(f.name))
        elif f.name in typed.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return typed.select(*cols)


# ---------------------------------------------------------------- jobs


def write_clean_csv_job(spark: SparkSession, root: str) -> DataFrame:
    products = source(spark, root, "drug_products").select(*CLEAN_CSV_COLUMNS)
    store = run_store(spark, "write_clean_csv")
    path = f"{store.root}/drug_products_csv"
    write_clean_csv(products, path)
    return read_clean_csv(spark, path).select(*CLEAN_CSV_COLUMNS)


def archive_snapshot_job(spark: SparkSession, root: str, as_of: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Snapshot the whole device master into ``store`` unless it has one of that day; returns the day's keys."""
    day = (as_of or now_as_of())[:10]
    store = run_store(spark, "archive_snapshot", store)
    out = archive_snapshot(spark, source(spark, root, "device_master"), store.root, day)
    return out.select("snapshot_day", "id", "primarydi", "deviceid", "updated_at")
