from pyspark.sql import functions as F

from masterkit.plans import catalogue as C
from masterkit.plans import devices as D
from masterkit.plans import feeds as L
from tests.helpers import collect


def ledger(spark, imported=(2,)):
    rows = [(i, f"https://h/f{i}_weekly.zip", "prod", i in imported, 0, "w", f"2024-01-{i:02d} 00:00:00") for i in range(1, 11)]
    df = spark.createDataFrame(rows, "id long, url string, environment string, imported boolean, attempts int, period string, c string")
    return df.withColumn("created_at", F.col("c").cast("timestamp_ntz")).withColumn("updated_at", F.col("created_at")).drop("c")


def test_pending_files_and_latest(spark):
    p = {r["id"]: (r["position"], r["passed_over"]) for r in L.pending_files(ledger(spark)).collect()}
    assert [p[i][0] for i in range(5, 11)] == [1, 2, 3, 4, 5, 6]
    assert p[3] == (None, True) and p[4] == (None, True) and p[1] == (None, True) and 2 not in p
    one = L.pending_files(ledger(spark), limit=1).where("position = 1").collect()
    assert [r["id"] for r in one] == [10]
    everything = L.pending_files(ledger(spark), limit=None).where("position is not null").count()
    assert everything == 8


def test_register_and_mark(spark):
    led = ledger(spark)
    urls = spark.createDataFrame([("https://h/f1_weekly.zip",), ("https://h/new_Deactivated.zip",)], "url string")
    out = L.register_files(led, urls, "prod", "2024-02-01 00:00:00")
    new = out.where(F.col("id") > 10).collect()
    assert [(r["id"], r["url"], r["period"], r["imported"], r["attempts"]) for r in new] == [(11, "https://h/new_Deactivated.zip", "x", False, 0)]
    marked = {r["id"]: r for r in L.mark_imported(led, urls, "2024-02-01 00:00:00").collect()}
    assert marked[1]["imported"] and marked[1]["attempts"] == 1 and not marked[3]["imported"]


def vocab(spark):
    cols = "rxcui string, rxaui string, sab string, tty string, str string"
    concepts = spark.createDataFrame([
        ("100", "a1", "RXNORM", "BN", "Duo-Max"), ("100", "a2", "RXNORM", "BN", "Duo-Max"),
        ("101", "a3", "RXNORM", "BN", "A, B"), ("200", "a4", "RXNORM", "IN", "Zinc"), ("201", "a5", "RXNORM", "IN", "alum"),
        ("202", "a6", "RXNORM", "IN", "Flu vaccine"), ("200", "a7", "OTHER", "IN", "zinc other"),
    ], cols)
    edges = spark.createDataFrame([("100", "has_tradename", "200"), ("100", "has_tradename", "201"), ("100", "has_tradename", "201"),
                                   ("101", "has_tradename", "200")], "rxcui1 string, rela string, rxcui2 string")
    return concepts, edges


def test_catalogue_and_migration(spark):
    concepts, edges = vocab(spark)
    cat = {(r["name"], r["is_generic"]): r for r in C.build_catalogue(concepts, edges).collect()}
    assert cat[("Duo-Max", 0)]["generic_name"] == "Zinc, alum"
    assert ("A, B", 0) not in cat and ("Zinc", 1) in cat and ("zinc other", 1) not in cat
    tagged = {r["name"]: r["product_category_id"] for r in C.tag_vaccines(C.build_catalogue(concepts, edges)).collect()}
    assert tagged["Flu vaccine"] == 8 and tagged["Zinc"] == 1
    # Made-up legacy product names.
    legacy = spark.createDataFrame([(5, "duo max", None), (9, "Other", "x"), (7, "", None)], "id long, name string, generic_name string")
    migrated, crosswalk = C.migrate_catalogue(legacy, concepts, edges)
    rows = {r["name"]: r for r in migrated.collect()}
    assert rows["Other"]["id"] == 9 and rows["Other"]["source"] == "USER" and rows["Other"]["product_category_id"] == 5
    assert "duo max" not in rows and all(r["id"] > 9 for r in rows.values() if r["source"] == "RXNORM")
    pairs = crosswalk.collect()
    assert [(p["old_id"], p["catalogue_name"]) for p in pairs] == [(5, "Duo-Max")]


def device_records(spark):
    schema = ("record_key string, source_file string, device_description string, company_name string, brand_name string, "
              "duns_number string, rx string, otc string, identifiers array<struct<device_id:string, device_id_type:string, "
              "device_id_issuing_agency:string, contains_di_number:string, pkg_quantity:int, pkg_discontinue_date:string, "
              "pkg_status:string, pkg_type:string>>, contacts array<struct<phone:string, phone_extension:string, email:string>>")
    ids = [("p1", "Primary", "GS1", None, None, "2020-01-02", None, None), ("s1", "Package", "GS1", "p1", 5, "bad", "x", "box")]
    # Made-up contact details.
    contacts = [("111", None, "a@example.com"), (None, "12", None)]
    rows = [("k1", "rel_Part2_of_5.xml", "Desc &amp; more", "Co", "B&reg;", "123", "TRUE", "false", ids, contacts),
            ("k2", "rel_Part10_of_5.xml", "Bare", "Co", "B", "", None, "x", [], [])]
    return spark.createDataFrame(rows, schema)


def test_device_flatten_stage_refresh(spark):
    rec = device_records(spark)
    flat = D.flatten_devices(rec).collect()
    assert len(flat) == 2 and {r["primarydi"] for r in flat} == {"p1"}
    assert flat[0]["phone"] == "111" and flat[0]["phoneextension"] == 12 and flat[0]["devicedescription"] == "Desc & more"
    assert flat[0]["brandname"] == "B®" and flat[0]["rx"] is True and flat[0]["dunsnumber"] == 123
    assert {str(r["pkgdiscontinuedate"]) for r in flat} == {"2020-01-02", "None"}
    assert D.stage_devices(rec).count() == 4
    master = spark.createDataFrame([], D.MASTER_COLUMNS)
    refreshed = D.refresh_devices(rec, master, "2024-02-01 00:00:00").collect()
    assert len(refreshed) == 5 and sorted(r["id"] for r in refreshed) == [1, 2, 3, 4, 5]
    assert any(r["primarydi"] is None and r["devicedescription"] == "Bare" for r in refreshed)
    parts = D.order_by_part_number(rec).collect()
    assert [(p["source_file"], p["rank"]) for p in parts] == [("rel_Part2_of_5.xml", 1), ("rel_Part10_of_5.xml", 2)]


def test_device_delta_round(spark):
    rec = device_records(spark)
    master = spark.createDataFrame([], D.MASTER_COLUMNS)
    first = D.device_delta(D.load_device_xml(rec), master, "2024-02-01 00:00:00")
    assert first.counts.first()["new_rows"] == 2
    again = D.device_delta(D.load_device_xml(rec), first.current.checkpoint(), "2024-02-02 00:00:00")
    c = again.counts.first()
    assert c["changed_keys"] == 0 and c["new_rows"] == 0 and again.archived.count() == 0
