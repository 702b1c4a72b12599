"""The monthly full release of providers, in its published layout: current lines, specialties, a comparison with the
registry, and the registry in the release's full width.

A release may list a provider on several lines; the last one counts. Organisations are left out, as in the registry.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterkit.functions.scalars import blank_to_null, parse_date_strict, parse_int, try_cast
from masterkit.operators.merge import merge_by_key
from masterkit.plans.common import run_store, source
from masterkit.plans.providers import (
    DATE_COLS,
    DROPPED_PATTERNS,
    FEED_TEXT_COLS,
    REGISTRY_DATA_COLS,
    clean_providers,
    exclude_organisations,
    exclude_value,
    is_deactivation,
)
from masterkit.session import now_as_of

TAXONOMY_SLOTS = 15
COMPARED_COLS = [c for c in REGISTRY_DATA_COLS if c != "npi"]


def last_line(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``npi`` and ``columns`` of each provider's line with the greatest ``row_number``; rows without an npi are left out."""
    values = F.struct(*columns)
    latest = rows.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.max_by(values, F.struct("row_number", F.xxhash64(*columns))).alias("_last"))
    return latest.select("npi", "_last.*")


def load_full_release(release: DataFrame) -> DataFrame:
    """The release's providers as registry rows, without ids and audit columns."""
    feed = release.withColumnsRenamed({"Provider_Organization_Name_Legal_Business_Name": "provider_organization_name", "Line_Number": "row_number"})
    feed = feed.select(*FEED_TEXT_COLS, "row_number", F.lit(None).cast("string").alias("source_url"))
    return last_line(clean_providers(feed), COMPARED_COLS)


def provider_specialties(release: DataFrame) -> DataFrame:
    """One row for each provider and taxonomy code, with the first slot that holds it and whether any marks it as primary."""
    slots = F.array(*[
        F.struct(
            F.lit(k).alias("slot"), blank_to_null(f"Healthcare_Provider_Taxonomy_Code_{k}").alias("code"),
            (F.upper(f"Healthcare_Provider_Primary_Taxonomy_Switch_{k}") == "Y").alias("primary"))
        for k in range(1, TAXONOMY_SLOTS + 1)
    ])
    # Only filled slots travel to the provider's task.
    lines = exclude_organisations(release).select(parse_int("NPI").alias("npi"), F.col("Line_Number").alias("row_number"), F.filter(slots, lambda s: s["code"].isNotNull()).alias("slots"))
    filled = last_line(lines, ["slots"]).select("npi", F.inline("slots"))
    return filled.groupBy("npi", F.col("code").alias("taxonomy_code")).agg(
        F.min("slot").alias("first_slot"), F.coalesce(F.bool_or("primary"), F.lit(False)).alias("is_primary"))


def reconcile_registry(registry: DataFrame, release: DataFrame) -> DataFrame:
    """Every difference between registry and release: providers on one side only, and each column whose values differ.

    Of several registry rows for one provider, the one with the lowest id counts.
    """
    kept = exclude_value(registry, "entity_type_code", 2).groupBy("npi").agg(F.min_by(F.struct(*COMPARED_COLS), "id").alias("ours"))
    given = load_full_release(release).select("npi", F.struct(*COMPARED_COLS).alias("theirs"))
    text = "column_name string, registry_value string, release_value string"

    def one_sided(status: str):
        return F.array(F.struct(F.lit(status).alias("status"), *[F.lit(None).cast("string").alias(c.split()[0]) for c in text.split(", ")]))

    values = F.array(*[
        F.struct(F.lit("changed").alias("status"), F.lit(c).alias("column_name"), F.col(f"ours.{c}").cast("string").alias("registry_value"), F.col(f"theirs.{c}").cast("string").alias("release_value"))
        for c in COMPARED_COLS
    ])
    differing = F.filter(values, lambda v: ~v["registry_value"].eqNullSafe(v["release_value"]))
    found = F.when(F.col("theirs").isNull(), one_sided("registry only")).when(F.col("ours").isNull(), one_sided("release only")).otherwise(differing)
    return kept.join(given, "npi", "full").select("npi", F.inline(found))


# Numbers of the wide registry, besides the provider's own.
WIDE_NUMBERS = {"entity_type_code": "int", "replacement_npi": "bigint", "provider_other_last_name_type_code": "int"}
# Groups in which the wide registry is shown: all columns whose names contain the group's name, in published order.
GROUPS = ("provider_other", "business_mailing_address", "practice_location_address", "authorized_official", "taxonomy_code", "taxonomy_switch", "parent_organization")


def wide_columns(release: DataFrame) -> list[str]:
    """The release's columns that the registry keeps: all but licences, other identifiers, taxonomy groups and the line number."""
    dropped = [re.compile(pattern) for pattern in DROPPED_PATTERNS]
    return [c.lower() for c in release.columns if c != "Line_Number" and not any(pattern.search(c) for pattern in dropped)]


def clean_release(release: DataFrame) -> DataFrame:
    """Typed lines of the release in the columns of the wide registry, by the rules of ``clean_providers``."""
    def typed(column: str):
        if column == "npi":
            return parse_int(column)
        if column in WIDE_NUMBERS:
            return try_cast(parse_int(column), WIDE_NUMBERS[column])
        return parse_date_strict(column) if column in DATE_COLS else blank_to_null(column)

    lines = release.select(*[typed(c).alias(c) for c in wide_columns(release)], F.col("Line_Number").alias("row_number"))
    lines = exclude_value(lines, "entity_type_code", 2).where("npi IS NOT NULL")
    return lines.withColumn("is_deactivation", is_deactivation("npi_deactivation_date", "npi_reactivation_date"))


def load_wide_registry(registry: DataFrame, release: DataFrame, as_of: str) -> DataFrame:
    """Apply the release as one file to the registry in full width; columns that ``registry`` lacks start as NULL.

    Of several registry rows for one provider, the one with the lowest id stays.
    """
    lines = clean_release(release)
    columns, types = wide_columns(release), dict(lines.dtypes)
    given = registry.withColumnRenamed("provider_organization_name", "provider_organization_name_legal_business_name")
    given = given.groupBy("npi").agg(F.min_by(F.struct(*[c for c in given.columns if c != "npi"]), "id").alias("row")).select("npi", "row.*")
    wide = given.select("id", *[(F.col(c) if c in given.columns else F.lit(None)).cast(types[c]).alias(c) for c in columns], "created_at", "updated_at")
    order = F.struct(F.col("is_deactivation").cast("int").alias("kind"), "row_number", F.xxhash64(*columns).alias("values"))
    return merge_by_key(wide, "npi", columns, as_of, patch_cols=DATE_COLS, order_col="_seq", source=lines.withColumn("_seq", order), patch_flag="is_deactivation")


def in_groups(registry: DataFrame) -> DataFrame:
    """The wide registry with names, addresses and other repeated columns as lists."""
    names = registry.columns[registry.columns.index("provider_last_name_legal_name") : registry.columns.index("provider_credential_text") + 1]
    groups = {"provider_name": names} | {group: [c for c in registry.columns if group in c] for group in GROUPS}
    group_of = {column: group for group, members in groups.items() for column in members}
    shown = dict.fromkeys(group_of.get(c, c) for c in registry.columns if c not in ("created_at", "updated_at"))
    return registry.select(*[F.array(*[F.col(c).cast("string") for c in groups[name]]).alias(name) if name in groups else name for name in shown])


# ---------------------------------------------------------------- jobs


def load_wide_registry_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Write the registry in full width after the monthly release, and return it in groups of columns."""
    loaded = load_wide_registry(source(spark, root, "provider_registry"), source(spark, root, "provider_release"), as_of or now_as_of())
    return in_groups(run_store(spark, "load_wide_registry").write(loaded, "provider_registry"))


def load_full_release_job(spark: SparkSession, root: str) -> DataFrame:
    return load_full_release(source(spark, root, "provider_release"))


def provider_specialties_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_specialties(source(spark, root, "provider_release"))


def reconcile_registry_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_registry(source(spark, root, "provider_registry"), source(spark, root, "provider_release"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

PROVIDER_SPECIALTIES_SQL = """
WITH line AS (
  SELECT * FROM provider_release WHERE coalesce(trunc(try_cast(trim(Entity_Type_Code) AS DOUBLE)), 0) <> 2),
latest AS (
  SELECT DISTINCT * FROM line
  QUALIFY Line_Number = max(Line_Number) OVER (PARTITION BY trunc(try_cast(trim(NPI) AS DOUBLE)))),
slot AS (
""" + " UNION ALL ".join(
    f"SELECT NPI, {k} AS slot, Healthcare_Provider_Taxonomy_Code_{k} AS code, Healthcare_Provider_Primary_Taxonomy_Switch_{k} AS mark FROM latest"
    for k in range(1, TAXONOMY_SLOTS + 1)) + """)
SELECT CAST(trunc(try_cast(trim(NPI) AS DOUBLE)) AS BIGINT) AS npi, code AS taxonomy_code, min(slot) AS first_slot,
       coalesce(bool_or(upper(mark) = 'Y'), false) AS is_primary
FROM slot WHERE trim(code) <> '' AND NPI IS NOT NULL GROUP BY 1, 2
"""
