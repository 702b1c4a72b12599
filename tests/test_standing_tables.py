"""Jobs that run again on tables they left, files that don't fit, and product names pushed from the master."""

import zipfile

import pytest
from pyspark.sql import functions as F

from masterkit.plans import catalogue, files, products
from masterkit.sources import readers
from masterkit.sources.store import TableStore
from masterkit.streaming.ingest import check_files
from tests.helpers import collect

OLD = "id long, master_id long, master_type string, name string, generic_name string"
MASTER = "master_id long, master_type string, proprietaryname string, nonproprietaryname string"


def test_merge_gives_one_product_for_each_master_key(spark):
    old = spark.createDataFrame([(1, 7, "Drug", "a", "b"), (2, 7, "Drug", "c", "d"), (3, 8, "Drug", "e", "f"), (4, None, None, "g", "h")], OLD)
    master = spark.createDataFrame([(7, "Drug", "Z", "Y"), (7, "Drug", "A", "X"), (9, "Drug", "N", "N")], MASTER)
    assert collect(products.merge_products(old, master)) == [(1, 7, "Drug", "A", "X"), (3, 8, "Drug", "e", "f"), (4, None, None, "g", "h")]


def test_product_delta_settles(spark):
    master = spark.createDataFrame([(7, "Drug", "Z", "Y"), (7, "Drug", "A", "X"), (8, "Drug", "e", "f")], MASTER)
    table = spark.createDataFrame([(1, 7, "Drug", "a", "b"), (3, 8, "Drug", "e", "f")], OLD.replace("generic_name", "nonproprietaryname").replace(" name", " proprietaryname"))
    table = table.withColumn("eff_date", F.lit(None).cast("date")).withColumn("end_date", F.lit(None).cast("date"))
    current, history, counts = products.delta_products(master, table, "2024-01-01 00:00:00")
    assert counts.first().changed_keys == 1 and history.count() == 1
    assert collect(current, ["id", "proprietaryname"]) == [(1, "A"), (3, "e")]
    assert products.delta_products(master, current, "2024-01-02 00:00:00")[2].first().changed_keys == 0


def test_append_counts_a_run_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    for run in ("one", "one", "two"):
        rows = store.append(spark.range(3), "history", run)
    assert rows.count() == 6


def test_second_migration_stops(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", str(tmp_path / "s")
    n = catalogue.migrate_catalogue_job(spark, folder, store=TableStore(spark, root)).count()
    with pytest.raises(Exception, match="(?i)rows|empty"):
        catalogue.migrate_catalogue_job(spark, folder, store=TableStore(spark, root))
    assert TableStore(spark, root).read("products").count() == n


def test_first_snapshot_of_a_day_stays_whole(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    n = files.archive_snapshot_job(spark, f"{data_dir}/sf0.001", "2024-01-01 08:00:00", store).count()
    assert files.archive_snapshot_job(spark, f"{data_dir}/sf0.01", "2024-01-01 09:00:00", store).count() == n
    assert len(spark.read.parquet(f"{store.root}/latest").columns) > 20


def test_delimited_files_bind_by_name_and_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,alpha\n")
    (tmp_path / "b.csv").write_text("name,id,more\nbeta,2,x\n")
    assert collect(readers.read_delimited(spark, str(tmp_path)).select("id", "name", "more")) == [("1", "alpha", None), ("2", "beta", "x")]
    large = tmp_path / "large"
    large.mkdir()
    (large / "c.csv").write_text("id,name\n" + "1,some text\n" * 800_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert readers.read_delimited(spark, str(large)).select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_archives_with_published_and_with_wrong_headers(spark, tmp_path):
    for name, head in (("good", "NPI,Entity Type Code"), ("bad", "Something,Else")):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as archive:
            archive.writestr("npidata_pfile_1.csv", f"{head}\n123,1\n")
    rows = readers.read_zip_members(spark, str(tmp_path), ["npi", "entity_type_code"])
    good, bad = readers.good_and_bad_files(rows)
    assert collect(good, ["npi", "entity_type_code"]) == [("123", "1")]
    assert [r.error for r in bad.collect()] == ["columns not in the header: npi, entity_type_code"]


def test_unreadable_code_archive_is_reported(spark, tmp_path):
    (tmp_path / "broken.zip").write_bytes(b"deliberately no archive")
    assert readers.unreadable_files(readers.read_zip_lines(spark, str(tmp_path))).count() == 1


def test_damaged_parquet_file_is_not_whole(spark, tmp_path):
    for name in ("good", "bad"):
        spark.range(200_000).coalesce(1).write.parquet(str(tmp_path / name))
    bad = next((tmp_path / "bad").glob("*.parquet"))
    data = bytearray(bad.read_bytes())
    data[len(data) // 2 : len(data) // 2 + 4000] = b"\0" * 4000  # damaged on purpose
    bad.write_bytes(data)
    paths = spark.createDataFrame([(str(p),) for p in tmp_path.glob("*/*.parquet")], "path string")
    checked = {r.path.split("/")[-2]: r.error for r in check_files(paths, spark.range(1).schema).collect()}
    assert checked["good"] is None and checked["bad"]


def test_files_in_any_order_give_one_registry(spark, tmp_path, sf001):
    from masterkit.plans import providers as P

    registry = spark.read.parquet(f"{sf001}/provider_registry.parquet").limit(0)
    blank = dict.fromkeys(registry.columns)
    known = [{**blank, "id": i, "npi": i, "provider_first_name": f"base {i}"} for i in (1, 2, 3)]
    registry = spark.createDataFrame([tuple(k.values()) for k in known], registry.schema)
    feed = spark.read.parquet(f"{sf001}/provider_feed.parquet").limit(0)
    empty = dict.fromkeys(feed.columns)

    def line(file, row, npi, name=None, off=None):
        return tuple({**empty, "source_url": file, "row_number": row, "npi": str(npi), "entity_type_code": "1" if name else None, "provider_first_name": name, "npi_deactivation_date": off}.values())

    # Providers 4 to 6 are new: one is switched off after it appears, one before, one never appears.
    landed = {
        "a": [line("a", 1, 1, "a1"), line("a", 2, 4, "a4"), line("a", 3, 5, off="01/01/2024"), line("a", 4, 2, off="01/02/2024")],
        "b": [line("b", 1, 1, off="02/01/2024"), line("b", 2, 4, off="02/02/2024"), line("b", 3, 5, "b5"), line("b", 4, 6, off="02/03/2024")],
        "c": [line("c", 1, 2, "c2"), line("c", 2, 3, "c3"), line("c", 3, 3, "c3 again")],
    }
    ledger = spark.createDataFrame([(i, f, "prod") for i, f in enumerate("abc")], "id long, url string, environment string")
    columns = P.REGISTRY_DATA_COLS

    def ordered(files):
        return P.with_feed_order(P.clean_providers(spark.createDataFrame([row for f in files for row in landed[f]], feed.schema)), ledger)

    want = collect(P.load_providers(registry, ordered("abc"), "2024-03-01 00:00:00"), columns)
    assert len(want) == 5
    for turn, order in enumerate((["c", "b", "a"], ["b", "ac"], ["abc", "b"])):
        store = TableStore(spark, str(tmp_path / str(turn)))
        P.standing_registry(store).write(registry)
        for files in order:
            result = P.load_into(store, ordered(files), "2024-03-01 00:00:00")
        assert collect(result, columns) == want and result.select("id").distinct().count() == 5
