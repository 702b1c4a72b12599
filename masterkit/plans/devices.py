"""Device release: flatten parsed device records into one row per identifier, stage and refresh them, and merge the
stage into the device master with history.

Flattening works on the nested lists inside each row (``filter``, ``element_at``, ``posexplode``), so it needs no
shuffle. Device keys compare case- and trailing-space-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masterkit.functions.html import unescape_html
from masterkit.functions.scalars import CODE_COLLATION, parse_bool, part_number, strip_space, try_cast
from masterkit.operators.delta import BOTH, DeltaResult, DeltaSpec, apply_delta
from masterkit.operators.ids import assign_ids, max_id
from masterkit.operators.keys import KeyPart
from masterkit.operators.relational import flag_present, new_rows_only
from masterkit.plans.common import project, run_store, source
from masterkit.plans.standing import compare_release, keep_history
from masterkit.session import as_of_date, as_of_ts, now_as_of
from masterkit.sources.store import KeyedTable, TableStore

DEVICE_COLS = ["primarydi", "deviceid", "deviceidtype", "devicedescription", "companyname", "phone", "phoneextension",
               "email", "brandname", "dunsnumber", "deviceidissuingagency", "containsdinumber", "pkgquantity",
               "pkgdiscontinuedate", "pkgstatus", "pkgtype", "rx", "otc"]
MASTER_COLUMNS = (
    "id bigint, primarydi string, deviceid string, deviceidtype string, devicedescription string, companyname string, "
    "phone string, phoneextension bigint, email string, brandname string, dunsnumber bigint, "
    "deviceidissuingagency string, containsdinumber string, pkgquantity int, pkgdiscontinuedate date, "
    "pkgstatus string, pkgtype string, rx boolean, otc boolean, eff_date date, end_eff_date date, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
DEVICE_KEY = tuple(KeyPart(c, CODE_COLLATION, True) for c in ("primarydi", "deviceid", "deviceidtype"))
DEVICE_DELTA = DeltaSpec(keys=DEVICE_KEY, compare=tuple(DEVICE_COLS))
# flag_present: the primary identifier must be equal (NULL is never found); the other two parts are NULL-safe.
FLAG_KEY = (KeyPart("primarydi", CODE_COLLATION, False), *DEVICE_KEY[1:])


def whole_number(c) -> Column:
    """Exact whole-number text to a long; blank or anything else gives NULL."""
    return try_cast(strip_space(c), "bigint")


def _is_primary(x: Column) -> Column:
    return F.lower(x["device_id_type"]) == F.lit("primary")


def primary_id(identifiers: Column) -> Column:
    """The device id of the first identifier typed ``primary`` in any case, else NULL."""
    return F.try_element_at(F.filter(identifiers, _is_primary), F.lit(1))["device_id"]


def last_with(contacts: Column, field: str) -> Column:
    """The value of ``field`` in the last contact that has it, else NULL."""
    return F.try_element_at(F.filter(contacts, lambda c: c[field].isNotNull()), F.lit(-1))[field]


def device_fields(records: DataFrame) -> DataFrame:
    """Device-level columns of each record: decoded text, parsed flags and numbers, primary id, last contact values."""
    return records.select(
        "record_key",
        "source_file",
        "identifiers",
        "contacts",
        primary_id(F.col("identifiers")).alias("primarydi"),
        unescape_html("device_description").alias("devicedescription"),
        unescape_html("company_name").alias("companyname"),
        unescape_html("brand_name").alias("brandname"),
        whole_number("duns_number").alias("dunsnumber"),
        parse_bool("rx").alias("rx"),
        parse_bool("otc").alias("otc"),
        last_with(F.col("contacts"), "phone").alias("phone"),
        whole_number(last_with(F.col("contacts"), "phone_extension")).alias("phoneextension"),
        last_with(F.col("contacts"), "email").alias("email"),
    )


def _identifier_cols(prefix: str = "_id") -> list[Column]:
    return [
        F.col(f"{prefix}.device_id").alias("deviceid"),
        F.col(f"{prefix}.device_id_type").alias("deviceidtype"),
        F.col(f"{prefix}.device_id_issuing_agency").alias("deviceidissuingagency"),
        F.col(f"{prefix}.contains_di_number").alias("containsdinumber"),
        F.col(f"{prefix}.pkg_quantity").cast("int").alias("pkgquantity"),
        F.when(F.col(f"{prefix}.pkg_discontinue_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date(F.col(f"{prefix}.pkg_discontinue_date"), "yyyy-MM-dd")).alias("pkgdiscontinuedate"),
        F.col(f"{prefix}.pkg_status").alias("pkgstatus"),
        F.col(f"{prefix}.pkg_type").alias("pkgtype"),
    ]


def flatten_devices(records: DataFrame) -> DataFrame:
    """One row per identifier of each device, in list order, with the device's columns repeated; no shuffle."""
    dev = device_fields(records)
    exploded = dev.select("*", F.posexplode("identifiers").alias("_pos", "_id"))
    idc = {name: expr for name, expr in zip(
        ["deviceid", "deviceidtype", "deviceidissuingagency", "containsdinumber", "pkgquantity", "pkgdiscontinuedate",
         "pkgstatus", "pkgtype"], _identifier_cols())}
    out = [idc[c] if c in idc else F.col(c) for c in DEVICE_COLS]
    return exploded.select(*out, "record_key", "source_file", (F.col("_pos") + 1).cast("int").alias("identifier_position"))


def load_device_xml(records: DataFrame) -> DataFrame:
    """Device master rows from a parsed release: ``flatten_devices`` with empty effective dates and the part number."""
    flat = flatten_devices(records)
    return flat.select(
        *DEVICE_COLS, "record_key", F.lit(None).cast("date").alias("eff_date"), F.lit(None).cast("date").alias("end_eff_date"),
        part_number("source_file").alias("part_number"), "identifier_position",
    )


def audit_primary_ids(records: DataFrame) -> DataFrame:
    """Devices with no identifier typed primary, or with several."""
    primaries = F.filter("identifiers", _is_primary)
    out = records.select(
        "record_key", "source_file",
        F.size(primaries).cast("int").alias("primary_count"),
        F.transform(primaries, lambda x: x["device_id"]).alias("primary_ids"),
        F.try_element_at(primaries, F.lit(1))["device_id"].alias("chosen_primarydi"),
    )
    return out.where(F.col("primary_count") != 1)


def split_release(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The release as three tables keyed by ``primarydi``: devices, identifiers and contacts."""
    dev = device_fields(records)
    devices = dev.select("primarydi", "devicedescription", "companyname", "brandname", "dunsnumber", "rx", "otc")
    identifiers = dev.select("primarydi", F.explode("identifiers").alias("_id")).select("primarydi", *_identifier_cols())
    contacts = dev.select("primarydi", F.explode("contacts").alias("_c")).select(
        "primarydi", F.col("_c.phone").alias("phone"), whole_number(F.col("_c.phone_extension")).alias("phoneextension"),
        F.col("_c.email").alias("email"),
    )
    return devices, identifiers, contacts


def stage_devices(records: DataFrame) -> DataFrame:
    """Devices inner-joined to identifiers, then left-joined to contacts, on ``primarydi``; ``pkgtype`` stays NULL."""
    devices, identifiers, contacts = split_release(records)
    devices = devices.where(F.col("primarydi").isNotNull())
    joined = devices.join(identifiers, "primarydi", "inner").join(contacts, "primarydi", "left")
    return joined.select(*[F.lit(None).cast("string").alias(c) if c == "pkgtype" else F.col(c) for c in DEVICE_COLS])


def refresh_devices(records: DataFrame, master: DataFrame, as_of: str) -> DataFrame:
    """Append the release to the master: two left joins keep bare devices; both effective dates are the run date."""
    devices, identifiers, contacts = split_release(records)
    d = devices.alias("d")
    i = identifiers.withColumnRenamed("primarydi", "_ipd")
    c = contacts.withColumnRenamed("primarydi", "_cpd")
    joined = d.join(i, d["primarydi"] == i["_ipd"], "left").join(c, d["primarydi"] == c["_cpd"], "left")
    rows = joined.select(*DEVICE_COLS).withColumns(
        {"eff_date": as_of_date(as_of), "end_eff_date": as_of_date(as_of), "created_at": as_of_ts(as_of), "updated_at": as_of_ts(as_of)}
    )
    with_ids = assign_ids(rows, list(DEVICE_COLS), max_id((master, "id")))
    return master.unionByName(with_ids.select(*master.columns))


def device_delta(stage: DataFrame, master: DataFrame, as_of: str, mode: str = BOTH):
    return apply_delta(stage.select(*DEVICE_COLS), master, DEVICE_DELTA, as_of, mode)


def order_by_part_number(records: DataFrame) -> DataFrame:
    """Release files in part-number order; a file name without a part number fails the job."""
    files = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("devices"))
    num = part_number("source_file")
    files = files.withColumn(
        "part_number",
        F.when(num.isNull(), F.raise_error(F.concat(F.lit("no part number in file name: "), F.col("source_file")))).otherwise(num).cast("int"),
    )
    # One row per release file here, so ranking them in a single ordered window stays small.
    rank = F.row_number().over(Window.orderBy("part_number", "source_file"))
    return files.select("source_file", "part_number", rank.cast("int").alias("rank"), "devices")


def replay_releases(records: DataFrame, master: DataFrame, store: TableStore, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Apply each release file to the master that the one before it left; returns the last master and the whole history.

    Files go by part number. ``inserted_in`` and ``replaced_in`` are the ranks of the files whose runs brought a row into the
    master (NULL: it was there before) and archived it. The loop is over deliveries; each run is a Spark job on one of them.
    """
    files = [r["source_file"] for r in order_by_part_number(records).orderBy("rank").collect()]
    start = master.withColumn("inserted_in", F.lit(None).cast("int"))
    current, history = start, start.where("false").withColumn("replaced_in", F.lit(None).cast("int"))
    for rank, name in enumerate(files, 1):
        stage = store.write(load_device_xml(records.where(F.col("source_file") == name)).select(*DEVICE_COLS), "devicemaster_stage")
        result, touched = compare_release(standing_devices(store), start, stage.withColumn("inserted_in", F.lit(rank)), DEVICE_DELTA, as_of)
        result.archived = result.archived.withColumn("replaced_in", F.lit(rank))
        history = keep_history(standing_devices(store), result)
        current = standing_devices(store).write(result.current, touched)
    return current, history


# ---------------------------------------------------------------- jobs


def flatten_devices_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_devices(source(spark, root, "device_records")).drop("source_file")


def load_device_xml_job(spark: SparkSession, root: str) -> DataFrame:
    rows = load_device_xml(source(spark, root, "device_records"))
    written = run_store(spark, "load_device_xml").write(rows, "devicemaster_stage")
    return written.select(*DEVICE_COLS, "record_key", "eff_date", "end_eff_date")


def audit_primary_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_primary_ids(source(spark, root, "device_records"))


def stage_devices_job(spark: SparkSession, root: str) -> DataFrame:
    return run_store(spark, "stage_devices").write(stage_devices(source(spark, root, "device_records")), "device_stage")


def refresh_devices_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    out = refresh_devices(source(spark, root, "device_records"), source(spark, root, "device_master"), as_of or now_as_of())
    return project(run_store(spark, "refresh_devices").write(out, "device_master"), MASTER_COLUMNS)


def standing_devices(store: TableStore) -> KeyedTable:
    """The device master that ``store`` keeps between releases."""
    return KeyedTable(store, "device_master", DEVICE_KEY)


def _compare_devices(spark: SparkSession, root: str, store: TableStore, as_of: str, mode: str = BOTH) -> tuple[DeltaResult, list[int] | None]:
    """Stage the release and compare it with the master that ``store`` has from earlier runs, or the given one."""
    stage = store.write(load_device_xml(source(spark, root, "device_records")), "devicemaster_stage")
    return compare_release(standing_devices(store), source(spark, root, "device_master"), stage.select(*DEVICE_COLS), DEVICE_DELTA, as_of, mode)


def delta_devices_job(spark: SparkSession, root: str, as_of: str | None = None, mode: str = BOTH, store: TableStore | None = None) -> DataFrame:
    """Merge the release into the device master. A ``store`` keeps it between runs, in buckets; without one the run stands alone."""
    kept, store = store is not None, run_store(spark, "delta_devices", store)
    result, touched = _compare_devices(spark, root, store, as_of or now_as_of(), mode)
    keep_history(standing_devices(store), result)
    store.write(result.counts, "device_delta_counts")
    current = standing_devices(store).write(result.current, touched) if kept else store.write(result.current, "device_master")
    return project(current, MASTER_COLUMNS)


def archive_superseded_devices_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of, store = as_of or now_as_of(), run_store(spark, "archive_superseded_devices")
    return project(store.append(_compare_devices(spark, root, store, as_of)[0].archived, "device_master_archive", as_of), MASTER_COLUMNS)


def device_delta_counts_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return _compare_devices(spark, root, run_store(spark, "device_delta_counts"), as_of or now_as_of())[0].counts


def replay_device_releases_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    records, master = source(spark, root, "device_records"), source(spark, root, "device_master")
    _, history = replay_releases(records, master, run_store(spark, "replay_device_releases"), as_of or now_as_of())
    return history.select(*DEVICE_COLS, "replaced_in", "inserted_in")


def order_by_part_number_job(spark: SparkSession, root: str) -> DataFrame:
    return order_by_part_number(source(spark, root, "device_records"))


def flag_present_job(spark: SparkSession, root: str) -> DataFrame:
    stage = flatten_devices(source(spark, root, "device_records"))
    out = flag_present(stage, source(spark, root, "device_master"), FLAG_KEY, "found", "matches")
    return out.select("record_key", "deviceid", "found", "matches")


def new_devices_only_job(spark: SparkSession, root: str) -> DataFrame:
    stage = flatten_devices(source(spark, root, "device_records"))
    out = new_rows_only(stage, source(spark, root, "device_master"), DEVICE_KEY)
    return out.select(*DEVICE_COLS, "record_key")


def parse_bool_job(spark: SparkSession, root: str) -> DataFrame:
    return source(spark, root, "device_records").select("record_key", parse_bool("rx").alias("rx"), parse_bool("otc").alias("otc"))


def unescape_html_job(spark: SparkSession, root: str) -> DataFrame:
    rec = source(spark, root, "device_records")
    return rec.select("record_key", *[unescape_html(c).alias(c) for c in ("device_description", "company_name", "brand_name")])


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

PRIMARY_ID_AUDIT_SQL = """
WITH p AS (SELECT record_key, source_file,
                  list_filter(identifiers, lambda x: lower(x.device_id_type) = 'primary') AS prim FROM device_records)
SELECT record_key, source_file, len(prim) AS primary_count, list_transform(prim, lambda x: x.device_id) AS primary_ids,
       prim[1].device_id AS chosen_primarydi
FROM p WHERE len(prim) <> 1
"""

DEVICE_FLAGS_SQL = """
SELECT record_key, CASE WHEN rx IS NULL THEN NULL ELSE lower(rx) = 'true' END AS rx,
       CASE WHEN otc IS NULL THEN NULL ELSE lower(otc) = 'true' END AS otc
FROM device_records
"""

PART_ORDER_SQL = """
WITH f AS (SELECT source_file, CAST(regexp_extract(source_file, '.*Part([0-9]+)', 1) AS INT) AS part_number,
                  count(*) AS devices FROM device_records GROUP BY 1)
SELECT source_file, part_number, row_number() OVER (ORDER BY part_number, source_file) AS rank, devices FROM f
"""

# Device keys compare case- and trailing-space-insensitively: lower(rtrim(x)).
DEVICE_KEY_LOOKUP_SQL = """
WITH s AS (
  SELECT record_key, list_filter(identifiers, lambda x: lower(x.device_id_type) = 'primary')[1].device_id AS primarydi,
         unnest(identifiers) AS i
  FROM device_records),
m AS (SELECT lower(rtrim(primarydi)) AS p, lower(rtrim(deviceid)) AS d, lower(rtrim(deviceidtype)) AS t, count(*) AS n
      FROM device_master WHERE primarydi IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.record_key, s.i.device_id AS deviceid, m.n IS NOT NULL AS found, coalesce(m.n, 0) AS matches
FROM s LEFT JOIN m ON lower(rtrim(s.primarydi)) = m.p
  AND lower(rtrim(s.i.device_id)) IS NOT DISTINCT FROM m.d AND lower(rtrim(s.i.device_id_type)) IS NOT DISTINCT FROM m.t
"""
