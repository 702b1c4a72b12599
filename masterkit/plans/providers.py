"""Provider registry: clean weekly and monthly feed rows and apply them to the registry by ``npi``.

A deactivation row (deactivation date, no reactivation date) only overwrites the four dates of a provider that is
already registered; every other row overwrites all file columns of its provider or registers a new one. Files apply
in ledger order; inside a file, upserts before deactivations, each by line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.functions.scalars import blank_to_null, file_name, parse_date_strict, parse_int, parse_int_failed, try_cast
from masterkit.operators.ids import assign_ids, max_id
from masterkit.operators.keys import KeyPart
from masterkit.operators.merge import merge_by_key
from masterkit.plans.common import project, run_store, source
from masterkit.plans.feeds import mark_imported
from masterkit.session import as_of_ts, now_as_of
from masterkit.sources import readers
from masterkit.sources.store import KeyedTable, TableStore

DATE_COLS = ["provider_enumeration_date", "last_update_date", "npi_deactivation_date", "npi_reactivation_date"]
FEED_TEXT_COLS = [
    "npi", "entity_type_code", "provider_organization_name", "provider_last_name_legal_name", "provider_first_name",
    "provider_other_last_name", "provider_business_mailing_address_postal_code",
    "provider_business_mailing_address_country_code", *DATE_COLS, "healthcare_provider_taxonomy_code_1",
    "provider_license_number_1", "other_provider_identifier_1",
]
# Columns the registry drops from the raw layout: licences, other identifiers and taxonomy groups.
DROPPED_PATTERNS = [r"(?i)^provider_license_number", r"(?i)^other_provider_identifier", r"(?i)^healthcare_provider_taxonomy_group"]
REGISTRY_DATA_COLS = [
    "npi", "entity_type_code", "provider_organization_name", "provider_last_name_legal_name", "provider_first_name",
    "provider_other_last_name", "provider_business_mailing_address_postal_code",
    "provider_business_mailing_address_country_code", *DATE_COLS, "healthcare_provider_taxonomy_code_1",
]
REGISTRY_COLUMNS = (
    "id bigint, npi bigint, entity_type_code int, provider_organization_name string, "
    "provider_last_name_legal_name string, provider_first_name string, provider_other_last_name string, "
    "provider_business_mailing_address_postal_code string, provider_business_mailing_address_country_code string, "
    "provider_enumeration_date date, last_update_date date, npi_deactivation_date date, npi_reactivation_date date, "
    "healthcare_provider_taxonomy_code_1 string, created_at timestamp_ntz, updated_at timestamp_ntz"
)


# ---------------------------------------------------------------- cleaning


def exclude_value(df: DataFrame, col, value) -> DataFrame:
    """Drop rows equal to ``value``; rows where the column is NULL are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(~c.eqNullSafe(F.lit(value)))


def exclude_organisations(feed: DataFrame) -> DataFrame:
    """Feed rows whose entity type does not read as 2; blank or unreadable types are kept."""
    return exclude_value(feed, parse_int("entity_type_code"), 2)


def is_deactivation(deactivation, reactivation, initialize: bool = False):
    """A deactivation has a deactivation date and no reactivation date, unless the load initialises the registry."""
    d = F.col(deactivation) if isinstance(deactivation, str) else deactivation
    r = F.col(reactivation) if isinstance(reactivation, str) else reactivation
    return F.lit(not initialize) & d.isNotNull() & r.isNull()


def split_deactivated(feed: DataFrame, initialize: bool = False) -> DataFrame:
    """Flag deactivation rows on raw text: dates are blank-to-NULL only, not parsed, so ``N/A`` counts as a value."""
    return feed.withColumn(
        "is_deactivation",
        is_deactivation(blank_to_null("npi_deactivation_date"), blank_to_null("npi_reactivation_date"), initialize),
    )


def clean_providers(feed: DataFrame, initialize: bool = False) -> DataFrame:
    """Typed provider rows: blank text to NULL, numbers truncated, dates strict ``M/d/yyyy``, organisations dropped.

    One projection over the scan; the reactivation date is parsed once. Rows keep ``source_url`` and ``row_number``.
    """
    text = [c for c in FEED_TEXT_COLS if c in feed.columns and c not in ("npi", "entity_type_code", *DATE_COLS)]
    typed = feed.select(
        parse_int("npi").alias("npi"),
        try_cast(parse_int("entity_type_code"), "int").alias("entity_type_code"),
        *[blank_to_null(c).alias(c) for c in text[:6]],
        *[parse_date_strict(c).alias(c) for c in DATE_COLS],
        *[blank_to_null(c).alias(c) for c in text[6:]],
        "source_url",
        "row_number",
    )
    typed = exclude_value(typed, "entity_type_code", 2)
    return typed.withColumn("is_deactivation", is_deactivation("npi_deactivation_date", "npi_reactivation_date", initialize))


def with_feed_order(cleaned: DataFrame, ledger: DataFrame, environment: str = "prod") -> DataFrame:
    """Add ``_file_order``: the file's ledger id in ``environment`` (files without one go last, by url)."""
    files = ledger.where(F.col("environment") == environment).groupBy(F.col("url").alias("_url")).agg(
        F.min("id").alias("_file_id")
    )
    joined = cleaned.join(files, cleaned["source_url"] == files["_url"], "left")
    return joined.withColumn(
        "_file_order", F.struct(F.coalesce("_file_id", F.lit(2**63 - 1)).alias("file_id"), F.col("source_url").alias("url"))
    ).drop("_url", "_file_id")


def _seq(kind: Column | None = None):
    parts = [F.col("_file_order").alias("file")]
    if kind is not None:
        parts.append(kind.alias("kind"))
    parts.append(F.col("row_number").alias("row"))
    parts.append(F.xxhash64(*REGISTRY_DATA_COLS).alias("values"))  # one order for rows that share file and line
    return F.struct(*parts)


def _apply_order():
    """The order in which all rows of a load apply: by file, updates before deactivations, by line."""
    return _seq(F.when(F.col("is_deactivation"), 1).otherwise(0))


# ---------------------------------------------------------------- loads


def load_providers(registry: DataFrame, ordered: DataFrame, as_of: str, id_floor: int = 0) -> DataFrame:
    """Apply cleaned, ordered feed rows to the registry; see the module docstring for the rules."""
    return merge_by_key(
        registry, "npi", REGISTRY_DATA_COLS, as_of, patch_cols=DATE_COLS, order_col="_seq", source=ordered.withColumn("_seq", _apply_order()),
        patch_flag="is_deactivation", id_floor=id_floor,
    )


def standing_registry(store: TableStore) -> KeyedTable:
    """The provider registry that ``store`` keeps between loads."""
    return KeyedTable(store, "provider_registry", (KeyPart("npi"),))


def load_into(store: TableStore, ordered: DataFrame, as_of: str, version: str | None = None) -> DataFrame:
    """Apply cleaned, ordered feed rows to the registry that ``store`` keeps; returns all of it.

    Files may come in any order: the table ``provider_last_rows`` keeps the last update and the last deactivation of each
    provider, unknown ones too, by the order of their files. They apply together with the new rows, so a late file does not
    undo a newer one. Only buckets with providers of the new rows are read and written. A ``version`` that is written again
    starts from the versions before it.
    """
    registry, last = standing_registry(store), KeyedTable(store, "provider_last_rows", (KeyPart("npi"),))
    rows = ordered.where(F.col("npi").isNotNull()).select(*REGISTRY_DATA_COLS, "row_number", "is_deactivation", "_file_order")
    touched = registry.buckets_of(rows)
    if store.before(last.name, version):
        rows = rows.unionByName(last.read(touched, version))
    latest = rows.groupBy("npi", "is_deactivation").agg(F.max_by(F.struct(*rows.columns), _apply_order()).alias("row")).select("row.*")
    last.write(latest, touched, version)
    floor = max_id((registry.read(before=version), "id"))
    loaded = load_providers(registry.read(touched, version), last.read(touched), as_of, floor)
    return registry.write(loaded, touched, version)


def load_archives(store: TableStore, folder: str, ledger: DataFrame, as_of: str, environment: str = "prod") -> tuple[DataFrame, DataFrame]:
    """Apply the zipped provider files in ``folder`` to the registry that ``store`` keeps: the ledger afterwards, and the files set aside.

    Each archive is unpacked once, and its rows and errors are written as they come. Only files that were read to their end are
    applied and marked as imported; the others are listed with their error and can come again.
    """
    landed = store.write(readers.read_zip_members(store.spark, folder, FEED_TEXT_COLS), "landed_files")
    good, bad = readers.good_and_bad_files(landed)
    urls = ledger.groupBy(file_name("url").alias("_name")).agg(F.min("url").alias("source_url"))
    rows = good.withColumn("_name", file_name("source_file")).join(urls, "_name")
    load_into(store, with_feed_order(clean_providers(rows), ledger, environment), as_of)
    applied = rows.select(F.col("source_url").alias("url")).distinct()
    return store.write(mark_imported(ledger, applied, as_of, environment), "feed_ledger"), store.write(bad, "quarantined_files")


def upsert_providers(registry: DataFrame, ordered: DataFrame, as_of: str) -> DataFrame:
    """Plain upsert: the last row per npi (file order, then line) overwrites all data columns; no deactivation rule."""
    return merge_by_key(registry, "npi", REGISTRY_DATA_COLS, as_of, upserts=ordered.withColumn("_seq", _seq()), order_col="_seq")


def patch_deactivations(registry: DataFrame, ordered: DataFrame, as_of: str) -> DataFrame:
    """Overwrite the four dates of registered providers from their last deactivation row; unknown npis are ignored."""
    deacts = ordered.where(F.col("is_deactivation")).withColumn("_seq", _seq())
    return merge_by_key(registry, "npi", REGISTRY_DATA_COLS, as_of, patches=deacts, patch_cols=DATE_COLS, order_col="_seq")


def load_counts(registry: DataFrame, ordered: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed file: rows checked, inserted, updated, patched and ignored, as the rows apply in order.

    A row's provider is present when it is registered or an earlier upsert created it. Of several identical copies
    of the creating line (same file and line), the first creates the provider and the rest update it.
    """
    kind = F.when(F.col("is_deactivation"), 1).otherwise(0)
    rows = ordered.withColumn(
        "_seq", F.struct(F.col("_file_order").alias("file"), kind.alias("kind"), F.col("row_number").alias("row"))
    )
    first_upsert = rows.where(~F.col("is_deactivation")).groupBy("npi").agg(F.min("_seq").alias("_first_upsert"))
    known = registry.select("npi", F.lit(True).alias("_registered"))
    j = rows.join(first_upsert, "npi", "left").join(known, "npi", "left")
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    created_before = F.col("_first_upsert").isNotNull() & (F.col("_first_upsert") < F.col("_seq"))
    keyed, deact = F.col("npi").isNotNull(), F.col("is_deactivation")
    creating = keyed & ~deact & ~registered & (F.col("_seq") == F.col("_first_upsert"))
    per_file = j.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_distinct(F.when(creating, F.col("npi"))).alias("inserted"),
        F.count(F.when(keyed & ~deact, 1)).alias("_upserts"),
        F.count(F.when(keyed & deact & (registered | created_before), 1)).alias("patched"),
        F.count(F.when(~keyed | (deact & ~(registered | created_before)), 1)).alias("ignored"),
    ).withColumn("updated", F.col("_upserts") - F.col("inserted"))
    all_files = files.select("source_url").distinct()
    out = all_files.join(per_file, "source_url", "left")
    return out.select(
        "source_url", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("checked", "inserted", "updated", "patched", "ignored")]
    )


def provider_history(registry: DataFrame, ordered: DataFrame) -> DataFrame:
    """Every version of each provider's data: its registry row, then one for each file that changes it.

    ``started_by`` is the file that began a version (NULL for the registry row), ``ended_by`` the one that began the next (NULL
    for the current one). Each provider's rows of a file are reduced to its last update and last deactivation first, so a
    provider has at most one row for each file when its versions are put in order.
    """
    update, off = ~F.col("is_deactivation"), F.col("is_deactivation")
    data, dates, order = F.struct(*REGISTRY_DATA_COLS[1:]), F.struct(*DATE_COLS), F.struct("row_number", F.xxhash64(*REGISTRY_DATA_COLS))
    steps = ordered.where(F.col("npi").isNotNull()).groupBy("npi", "_file_order", "source_url").agg(
        F.max_by(F.when(update, data), F.when(update, order)).alias("update"), F.max_by(F.when(off, dates), F.when(off, order)).alias("off"))
    start = registry.groupBy("npi").agg(F.min_by(data, "id").alias("update")).select("npi", F.lit(None).cast(steps.schema["_file_order"].dataType).alias("_file_order"), "update")
    steps = steps.unionByName(start, allowMissingColumns=True)

    by_file = Window.partitionBy("npi").orderBy("_file_order")  # NULL, the registry row, comes first
    steps = steps.withColumn("updates", F.count("update").over(by_file)).where("updates > 0")
    since_update = Window.partitionBy("npi", "updates").orderBy("_file_order")
    steps = steps.withColumn("data", F.last("update", True).over(by_file)).withColumn("off", F.last("off", True).over(since_update))
    values = [F.when(F.col("off").isNotNull(), F.col(f"off.{c}")).otherwise(F.col(f"data.{c}")).alias(c) if c in DATE_COLS else F.col(f"data.{c}") for c in REGISTRY_DATA_COLS[1:]]
    states = steps.select("npi", "_file_order", "source_url", F.struct(*values).alias("state"))
    states = states.withColumn("before", F.lag("state").over(by_file)).where(~F.col("state").eqNullSafe(F.col("before")))
    return states.select("npi", F.row_number().over(by_file).alias("version"), F.col("source_url").alias("started_by"), F.lead("source_url").over(by_file).alias("ended_by"), "state.*")


def bulk_load(registry: DataFrame, ordered: DataFrame, as_of: str) -> DataFrame:
    """Initial bulk load: an existing npi always wins; each new npi takes its first row, ids in source order."""
    ups = ordered.where(~F.col("is_deactivation") & F.col("npi").isNotNull()).withColumn("_seq", _seq())
    first = ups.groupBy("npi").agg(F.min_by(F.struct(*REGISTRY_DATA_COLS), F.col("_seq")).alias("_r"), F.min("_seq").alias("_seq"))
    new = first.join(registry.select("npi"), "npi", "left_anti").select("_r.*", "_seq")
    new = new.withColumns({"created_at": as_of_ts(as_of), "updated_at": as_of_ts(as_of)})
    with_ids = assign_ids(new, ["_seq"], max_id((registry, "id")))
    return registry.unionByName(with_ids.select(*registry.columns))


def new_provider_ids(registry: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Ids for providers new to the registry: consecutive above the greatest id, in ascending npi order."""
    npis = cleaned.where(~F.col("is_deactivation") & F.col("npi").isNotNull()).select("npi").distinct()
    new = npis.join(registry.select("npi"), "npi", "left_anti")
    return assign_ids(new, ["npi"], max_id((registry, "id")), "new_id").select("npi", "new_id")


def reject_bad_rows(feed: DataFrame) -> DataFrame:
    """Rows whose npi is blank, unreadable or not ten digits, or whose entity type is non-blank and unreadable."""
    npi = parse_int("npi")
    bad_npi = npi.isNull() | (npi < F.lit(1_000_000_000)) | (npi > F.lit(9_999_999_999))
    bad_type = parse_int_failed("entity_type_code")
    reason = F.when(bad_npi, F.lit("npi")).when(bad_type, F.lit("entity_type_code"))
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def conform_to_registry(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bind raw feed rows by name to the registry layout; returns (conformed rows, rejected cells).

    Licence and other-identifier columns are dropped first; any other input column the registry lacks is an error.
    """
    from masterkit.operators.clean import conform_to_schema, drop_columns_matching

    target = T.StructType(
        [f for f in T._parse_datatype_string(REGISTRY_COLUMNS).fields if f.name not in ("id", "created_at", "updated_at")]
        + [T.StructField("source_url", T.StringType()), T.StructField("row_number", T.LongType())]
    )
    pruned = drop_columns_matching(feed, DROPPED_PATTERNS)
    casts = {"npi": parse_int, "entity_type_code": lambda c: try_cast(parse_int(c), "int")}
    casts.update({d: parse_date_strict for d in DATE_COLS})
    return conform_to_schema(pruned, target, casts, keep=["source_url", "row_number"])


# ---------------------------------------------------------------- jobs


def clean_providers_job(spark: SparkSession, root: str) -> DataFrame:
    out = clean_providers(source(spark, root, "provider_feed"))
    return run_store(spark, "clean_providers").write(out, "provider_clean")


def exclude_organisations_job(spark: SparkSession, root: str) -> DataFrame:
    return exclude_organisations(source(spark, root, "provider_feed")).select(
        "npi", "source_url", "row_number", "entity_type_code"
    )


def split_deactivated_job(spark: SparkSession, root: str, initialize: bool = False) -> DataFrame:
    return split_deactivated(source(spark, root, "provider_feed"), initialize).select(
        "npi", "source_url", "row_number", "is_deactivation"
    )


def _ordered_feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    registry = source(spark, root, "provider_registry")
    ledger = source(spark, root, "feed_ledger")
    ordered = with_feed_order(clean_providers(source(spark, root, "provider_feed")), ledger)
    return registry, ledger, ordered


def load_providers_job(spark: SparkSession, root: str, as_of: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Apply the feed to the registry. A ``store`` keeps it between loads, in buckets; without one the load stands alone."""
    as_of, kept = as_of or now_as_of(), store is not None
    registry, ledger, ordered = _ordered_feed(spark, root)
    store = run_store(spark, "load_providers", store)
    if kept:
        if not standing_registry(store).exists():
            standing_registry(store).write(registry)
        result = load_into(store, ordered, as_of)
    else:
        result = store.write(load_providers(registry, ordered, as_of), "provider_registry")
    applied = source(spark, root, "provider_feed").select(F.col("source_url").alias("url")).distinct()
    store.write(mark_imported(ledger, applied, as_of, "prod"), "feed_ledger")
    return project(result, REGISTRY_COLUMNS)


def provider_history_job(spark: SparkSession, root: str) -> DataFrame:
    registry, _, ordered = _ordered_feed(spark, root)
    return provider_history(registry, ordered)


def upsert_providers_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    registry, _, ordered = _ordered_feed(spark, root)
    out = upsert_providers(registry, ordered, as_of or now_as_of())
    return project(out, "id bigint, npi bigint, provider_last_name_legal_name string, last_update_date date, "
                        "npi_deactivation_date date, created_at timestamp_ntz, updated_at timestamp_ntz")


def patch_deactivations_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    registry, _, ordered = _ordered_feed(spark, root)
    out = patch_deactivations(registry, ordered, as_of or now_as_of())
    return project(out, "id bigint, npi bigint, provider_enumeration_date date, last_update_date date, "
                        "npi_deactivation_date date, npi_reactivation_date date, updated_at timestamp_ntz")


def provider_load_counts_job(spark: SparkSession, root: str) -> DataFrame:
    registry, _, ordered = _ordered_feed(spark, root)
    return load_counts(registry, ordered, source(spark, root, "provider_feed"))


def bulk_load_providers_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    registry, _, ordered = _ordered_feed(spark, root)
    written = run_store(spark, "bulk_load_providers").write(bulk_load(registry, ordered, as_of or now_as_of()), "provider_registry")
    return project(written, "id bigint, npi bigint, provider_last_name_legal_name string, provider_enumeration_date date, created_at timestamp_ntz")


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    registry = source(spark, root, "provider_registry")
    return new_provider_ids(registry, clean_providers(source(spark, root, "provider_feed")))


def reject_bad_provider_rows_job(spark: SparkSession, root: str) -> DataFrame:
    rejects = reject_bad_rows(source(spark, root, "provider_feed")).select(
        "source_url", "row_number", "npi", "entity_type_code", "reason"
    )
    return run_store(spark, "reject_bad_provider_rows").write(rejects, "provider_quarantine")


def conform_to_schema_job(spark: SparkSession, root: str) -> DataFrame:
    conformed, rejects = conform_to_registry(source(spark, root, "provider_feed"))
    run_store(spark, "conform_to_schema").write(rejects, "provider_rejects")
    return conformed.select("npi", "entity_type_code", "provider_last_name_legal_name", "provider_enumeration_date",
                            "source_url", "row_number")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

# Text read as a number, truncated toward zero (DuckDB's DECIMAL(38,18) parse mirrors the Spark expression).
ORGANISATIONS_EXCLUDED_SQL = """
SELECT npi, source_url, row_number, entity_type_code FROM provider_feed
WHERE CAST(trunc(TRY_CAST(trim(entity_type_code) AS DECIMAL(38,18))) AS BIGINT) IS DISTINCT FROM 2
"""

DEACTIVATION_FLAGS_SQL = """
SELECT npi, source_url, row_number,
       (NOT regexp_matches(coalesce(npi_deactivation_date, ''), '^\\s*$'))
       AND (npi_reactivation_date IS NULL OR regexp_matches(npi_reactivation_date, '^\\s*$')) AS is_deactivation
FROM provider_feed
"""

NEW_PROVIDER_IDS_SQL = """
WITH c AS (
  SELECT TRY_CAST(trunc(TRY_CAST(trim(npi) AS DECIMAL(38,18))) AS BIGINT) AS npi,
         TRY_CAST(trunc(TRY_CAST(trim(entity_type_code) AS DECIMAL(38,18))) AS BIGINT) AS et,
         CASE WHEN regexp_full_match(npi_deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(npi_deactivation_date, '%m/%d/%Y') END AS d,
         CASE WHEN regexp_full_match(npi_reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(npi_reactivation_date, '%m/%d/%Y') END AS r
  FROM provider_feed),
n AS (SELECT DISTINCT npi FROM c
      WHERE npi IS NOT NULL AND et IS DISTINCT FROM 2 AND NOT (d IS NOT NULL AND r IS NULL)
        AND npi NOT IN (SELECT npi FROM provider_registry))
SELECT npi, (SELECT max(id) FROM provider_registry) + row_number() OVER (ORDER BY npi) AS new_id FROM n
"""
