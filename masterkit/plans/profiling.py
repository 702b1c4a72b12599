"""Raw-feed inspection: header normalisation, scalar parsing previews, column profiles and suggested types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterkit.functions.scalars import blank_to_null, normalize_date, parse_date_strict, parse_int, parse_int_failed
from masterkit.operators.clean import GENERIC, PROVIDER, clean_name_column
from masterkit.operators.profile import infer_column_types, profile_columns
from masterkit.plans.common import source
from masterkit.plans.providers import DATE_COLS

# Raw provider headers carry this note on foreign-address columns.
COUNTRY_NOTE = " (If outside US)"


def raw_header_names(df: DataFrame) -> DataFrame:
    """The release's raw header spellings, rebuilt from a frame's cleaned column names (one row per column)."""
    names = F.array(*[F.lit(c) for c in df.columns])
    base = df.sparkSession.range(1).select(F.explode(names).alias("_name"))
    words = F.transform(F.split("_name", "_"), lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 20))))
    title = F.array_join(words, " ")
    raw = F.when(F.col("_name").endswith("_country_code"), F.concat(title, F.lit(COUNTRY_NOTE))).otherwise(title)
    return base.select(raw.alias("raw_name"))


def clean_header_table(names: DataFrame, styles=(GENERIC, PROVIDER)) -> DataFrame:
    """Each raw name cleaned in each style."""
    parts = [names.select(F.lit(s).alias("style"), "raw_name", clean_name_column(F.col("raw_name"), s).alias("clean_name")) for s in styles]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_header_table(raw_header_names(source(spark, root, "provider_feed")))


def parse_provider_dates_job(spark: SparkSession, root: str) -> DataFrame:
    feed = source(spark, root, "provider_feed")
    return feed.select("source_url", "row_number", *[parse_date_strict(c).alias(c) for c in DATE_COLS])


def normalize_dates_job(spark: SparkSession, root: str) -> DataFrame:
    feed = source(spark, root, "provider_feed")
    date_cols = [c for c in feed.columns if "_date" in c]
    return feed.select("source_url", "row_number", *[normalize_date(c).alias(c) for c in date_cols])


def blank_to_null_job(spark: SparkSession, root: str, whitespace: bool = True) -> DataFrame:
    feed = source(spark, root, "provider_feed")
    text = [f.name for f in feed.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = feed.select(*[blank_to_null(c, whitespace).alias(c) if c in text else F.col(c) for c in feed.columns])
    return cleaned.select("npi", "source_url", "row_number", "entity_type_code", "provider_last_name_legal_name", "provider_first_name")


def parse_int_job(spark: SparkSession, root: str) -> DataFrame:
    feed = source(spark, root, "provider_feed")
    return feed.select(
        "source_url", "row_number",
        parse_int("npi").alias("npi"), parse_int("entity_type_code").alias("entity_type_code"),
        parse_int_failed("npi").alias("npi_bad"), parse_int_failed("entity_type_code").alias("type_bad"),
    )


def profile_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(source(spark, root, "provider_feed"))


def infer_column_types_job(spark: SparkSession, root: str, varchar_factor: int = 1) -> DataFrame:
    return infer_column_types(profile_columns(source(spark, root, "provider_feed"), exactness=True), varchar_factor)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


def _strict_date_sql(c: str) -> str:
    return (f"CAST(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y') END AS DATE)")


def _iso_text_sql(c: str) -> str:
    return f"CASE WHEN {c} = '' THEN NULL ELSE coalesce(strftime({_strict_date_sql(c)}, '%Y-%m-%d'), {c}) END"


STRICT_DATES_SQL = (
    "SELECT source_url, row_number, "
    + ", ".join(f"{_strict_date_sql(c)} AS {c}" for c in DATE_COLS)
    + " FROM provider_feed"
)

ISO_DATE_TEXT_SQL = (
    "SELECT source_url, row_number, "
    + ", ".join(f"{_iso_text_sql(c)} AS {c}" for c in DATE_COLS)
    + " FROM provider_feed"
)

BLANKS_AS_NULL_SQL = """
SELECT CASE WHEN regexp_matches(npi, '^\\s*$') THEN NULL ELSE npi END AS npi, source_url, row_number,
       CASE WHEN regexp_matches(entity_type_code, '^\\s*$') THEN NULL ELSE entity_type_code END AS entity_type_code,
       CASE WHEN regexp_matches(provider_last_name_legal_name, '^\\s*$') THEN NULL ELSE provider_last_name_legal_name END AS provider_last_name_legal_name,
       CASE WHEN regexp_matches(provider_first_name, '^\\s*$') THEN NULL ELSE provider_first_name END AS provider_first_name
FROM provider_feed
"""

PARSED_NUMBERS_SQL = """
WITH p AS (
  SELECT source_url, row_number, npi AS npi_text, entity_type_code AS type_text,
         TRY_CAST(trunc(TRY_CAST(trim(npi) AS DECIMAL(38,18))) AS BIGINT) AS npi,
         TRY_CAST(trunc(TRY_CAST(trim(entity_type_code) AS DECIMAL(38,18))) AS BIGINT) AS entity_type_code
  FROM provider_feed)
SELECT source_url, row_number, npi, entity_type_code,
       (npi_text IS NOT NULL AND NOT regexp_matches(npi_text, '^\\s*$') AND npi IS NULL) AS npi_bad,
       (type_text IS NOT NULL AND NOT regexp_matches(type_text, '^\\s*$') AND entity_type_code IS NULL) AS type_bad
FROM p
"""
