"""The full provider release against the registry, and device releases applied one after another."""

from pyspark.sql import functions as F

from masterkit.plans import devices, full_release
from masterkit.sources.store import TableStore
from tests.helpers import collect


def test_registry_differences_by_column(spark, sf001):
    release = spark.read.parquet(f"{sf001}/provider_release.parquet").limit(0)
    empty = dict.fromkeys(release.columns)
    lines = [
        {"NPI": "1000000001", "Line_Number": 1, "Provider_First_Name": "OLD"},
        {"NPI": "1000000001.0", "Line_Number": 2, "Provider_First_Name": "ANN", "Last_Update_Date": "2/3/2020", "Entity_Type_Code": "1"},
        {"NPI": "1000000002", "Line_Number": 3, "Entity_Type_Code": "2"}, {"NPI": "1000000003", "Line_Number": 4}, {"NPI": "1000000005", "Line_Number": 5},
    ]
    release = spark.createDataFrame([tuple({**empty, **line}.values()) for line in lines], release.schema)
    registry = spark.read.parquet(f"{sf001}/provider_registry.parquet").limit(0)
    known = dict.fromkeys(registry.columns)
    ours = [
        {"id": 1, "npi": 1000000001, "provider_first_name": "ann", "entity_type_code": 1}, {"id": 2, "npi": 1000000001, "provider_first_name": "x"},
        {"id": 3, "npi": 1000000002, "entity_type_code": 1}, {"id": 4, "npi": 1000000003}, {"id": 5, "npi": 1000000004, "entity_type_code": 2},
    ]
    registry = spark.createDataFrame([tuple({**known, **row}.values()) for row in ours], registry.schema)
    assert collect(full_release.reconcile_registry(registry, release)) == [
        (1000000001, "changed", "last_update_date", None, "2020-02-03"), (1000000001, "changed", "provider_first_name", "ann", "ANN"),
        (1000000002, "registry only", None, None, None), (1000000005, "release only", None, None, None)]


def test_replayed_releases_lose_no_row(spark, sf001, tmp_path):
    records, master = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("device_records", "device_master"))
    store = TableStore(spark, str(tmp_path / "s"))
    current, history = devices.replay_releases(records, master, store, "2024-01-01 00:00:00")
    archived = history.count()
    assert archived > 0 and history.where("inserted_in >= replaced_in").count() == 0
    old = current.where("inserted_in IS NULL").select("id").union(history.where("inserted_in IS NULL").select("id"))
    assert collect(old) == collect(master.select("id"))
    last = devices.order_by_part_number(records).orderBy(F.desc("rank")).first().source_file
    again = devices.device_delta(devices.load_device_xml(records.where(F.col("source_file") == last)), current, "2024-01-02 00:00:00")
    assert again.archived.count() == 0 and again.inserted.count() == 0
    _, history = devices.replay_releases(records, master, TableStore(spark, store.root), "2024-01-01 00:00:00")
    assert history.count() == archived
