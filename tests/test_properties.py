"""Whole-table properties of the jobs over the sf0.01 tables."""

import os
import tempfile

from pyspark.sql import functions as F
from masterkit.plans import providers as P
from masterkit.plans.common import source
from masterkit.sources.store import TableStore
from masterkit.streaming.ingest import LEDGER, REGISTRY, batch_applier, seed_store
from tests.helpers import collect

AS_OF = "2024-02-01 00:00:00"


def test_provider_load_independent_of_partitions(spark, sf001):
    reg, led, feed = (source(spark, sf001, n) for n in ("provider_registry", "feed_ledger", "provider_feed"))
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            out = P.load_providers(reg, P.with_feed_order(P.clean_providers(feed), led), AS_OF)
            results.append(collect(out))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="masterkit-replay-"))
    seed_store(store, source(spark, sf001, "provider_registry"), source(spark, sf001, "feed_ledger"))
    feed = source(spark, sf001, "provider_feed")
    apply = batch_applier(store, AS_OF, feed.schema)
    batch = spark.createDataFrame([(path,) for path in feed.inputFiles()], "path string")
    apply(batch, 0)
    first = collect(store.read(REGISTRY))
    path = store.path(REGISTRY)
    apply(batch, 0)
    assert store.path(REGISTRY) == path and collect(store.read(REGISTRY)) == first
    ledger = store.read(LEDGER).where("environment = 'prod'")
    feed_urls = feed.select(F.col("source_url").alias("url")).distinct()
    assert ledger.join(feed_urls, "url").where("not imported").count() == 0
    assert os.path.basename(path) == "v=000000000001"


def test_snapshot_first_run_of_day_wins(spark):
    from masterkit.sources.sinks import archive_snapshot

    root = tempfile.mkdtemp(prefix="masterkit-snap-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    changed = spark.createDataFrame([(1, "z")], "id long, v string")
    assert collect(archive_snapshot(spark, first, root, "2024-02-01"), ["id", "v"]) == [(1, "a"), (2, "b")]
    assert collect(archive_snapshot(spark, changed, root, "2024-02-01"), ["id", "v"]) == [(1, "a"), (2, "b")]
    assert collect(spark.read.parquet(f"{root}/latest"), ["id", "v"]) == [(1, "a"), (2, "b")]
    archive_snapshot(spark, changed, root, "2024-02-02")
    assert collect(spark.read.parquet(f"{root}/latest"), ["id", "v"]) == [(1, "z")]


def test_device_stage_and_refresh_counts_brute_force(spark, sf001):
    from masterkit.plans import devices as D

    records = source(spark, sf001, "device_records")
    pdf = records.toPandas()

    def primary(ids):
        for i in ids:
            if i["device_id_type"] is not None and i["device_id_type"].lower() == "primary":
                return i["device_id"]
        return None

    pdf["pd"] = pdf.identifiers.map(primary)
    devices = pdf.groupby("pd", dropna=False).size()
    idents = pdf.assign(n=pdf.identifiers.map(len)).groupby("pd", dropna=False).n.sum()
    contacts = pdf.assign(n=pdf.contacts.map(len)).groupby("pd", dropna=False).n.sum()
    keyed = [k for k in devices.index if k is not None and not (isinstance(k, float) and k != k)]
    stage_rows = sum(devices[k] * idents[k] * max(1, contacts[k]) for k in keyed if idents[k] > 0)
    assert D.stage_devices(records).count() == stage_rows
    bare = int(devices.drop(keyed).sum()) if len(devices) > len(keyed) else 0
    refresh_rows = sum(devices[k] * max(1, idents[k]) * max(1, contacts[k]) for k in keyed) + bare
    master = source(spark, sf001, "device_master")
    assert D.refresh_devices(records, master, AS_OF).count() == master.count() + refresh_rows


def test_new_devices_agree_with_flags(spark, sf001):
    from masterkit.operators.relational import flag_present, new_rows_only
    from masterkit.plans import devices as D

    stage = D.flatten_devices(source(spark, sf001, "device_records"))
    master = source(spark, sf001, "device_master")
    new = new_rows_only(stage, master, D.DEVICE_KEY).where("primarydi is not null").count()
    flags = flag_present(stage, master, D.FLAG_KEY, "found").where("primarydi is not null and not found").count()
    assert new == flags


def test_device_history_balance(spark, sf001):
    from masterkit.plans import devices as D

    stage = D.load_device_xml(source(spark, sf001, "device_records")).checkpoint()
    master = source(spark, sf001, "device_master")
    res = D.device_delta(stage, master, AS_OF)
    assert master.count() + res.inserted.count() == res.current.count() + res.archived.count()
    c = res.counts.first()
    assert c["checked"] == stage.count() and c["replaced_rows"] == res.archived.count()
    assert c["new_rows"] + c["changed_rows"] == res.inserted.count()
