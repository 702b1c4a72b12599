import os

import pandas as pd
from pyspark.sql import functions as F

from masterkit.plans import providers as P
from tests.helpers import collect

AS_OF = "2024-02-01 00:00:00"
FEED_COLS = ["npi", "source_url", "row_number", "entity_type_code", "provider_organization_name",
             "provider_last_name_legal_name", "provider_first_name", "provider_other_last_name",
             "provider_business_mailing_address_postal_code", "provider_business_mailing_address_country_code",
             "provider_enumeration_date", "last_update_date", "npi_deactivation_date", "npi_reactivation_date",
             "healthcare_provider_taxonomy_code_1", "provider_license_number_1", "other_provider_identifier_1"]


def feed_row(npi, url, row, etype="1", name=None, postal=None, deact="", react="", enum="01/02/2010"):
    r = dict.fromkeys(FEED_COLS, "")
    r.update(npi=str(npi), source_url=url, row_number=row, entity_type_code=etype, provider_last_name_legal_name=name or "",
             provider_business_mailing_address_postal_code=postal or "", npi_deactivation_date=deact,
             npi_reactivation_date=react, provider_enumeration_date=enum, last_update_date="01/02/2024")
    return r


def registry(spark):
    rows = [(i, 1000000000 + i, 1, f"Old{i}") for i in (1, 2, 3)]
    df = spark.createDataFrame(rows, "id long, npi long, entity_type_code int, provider_last_name_legal_name string")
    for c, t in [("provider_organization_name", "string"), ("provider_first_name", "string"), ("provider_other_last_name", "string"),
                 ("provider_business_mailing_address_postal_code", "string"), ("provider_business_mailing_address_country_code", "string"),
                 ("provider_enumeration_date", "date"), ("last_update_date", "date"), ("npi_deactivation_date", "date"),
                 ("npi_reactivation_date", "date"), ("healthcare_provider_taxonomy_code_1", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    df = df.withColumns({"created_at": F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"),
                         "updated_at": F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")})
    return df.select("id", *P.REGISTRY_DATA_COLS, "created_at", "updated_at")


def ledger(spark):
    rows = [(10, "https://h/f1_weekly.zip", "prod"), (11, "https://h/f2_weekly.zip", "prod")]
    return spark.createDataFrame(rows, "id long, url string, environment string").withColumns(
        {"imported": F.lit(False), "attempts": F.lit(0), "period": F.lit("w"),
         "created_at": F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), "updated_at": F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")})


def feed(spark):
    f1, f2 = "https://h/f1_weekly.zip", "https://h/f2_weekly.zip"
    # Made-up provider rows covering each load rule.
    rows = [
        feed_row(1000000001, f1, 1, "1", "New"),
        feed_row(1000000002, f1, 2, "", "", deact="05/06/2020"),
        feed_row(1000000003, f1, 3, "1", "Back", deact="05/06/2020", react="07/08/2021"),
        feed_row(1000000004, f1, 4, "1", "NA", postal="02134"),
        feed_row(1000000005, f1, 5, "2", "Org"),
        feed_row(1000000006, f1, 6, "", "", deact="05/06/2020"),
        feed_row(1000000007, f1, 7, "1", "Seven"),
        feed_row(1000000007, f2, 1, "", "", deact="09/10/2022"),
    ]
    return spark.createDataFrame(pd.DataFrame(rows)[FEED_COLS])


def test_provider_load_rules(spark):
    out = P.load_providers(registry(spark), P.with_feed_order(P.clean_providers(feed(spark)), ledger(spark)), AS_OF)
    got = {r["npi"]: r for r in out.collect()}
    assert got[1000000001]["provider_last_name_legal_name"] == "New" and got[1000000001]["id"] == 1
    assert str(got[1000000001]["created_at"]) == "2023-01-01 00:00:00"
    assert got[1000000002]["provider_last_name_legal_name"] == "Old2" and str(got[1000000002]["npi_deactivation_date"]) == "2020-05-06"
    assert got[1000000002]["provider_enumeration_date"] is not None
    assert str(got[1000000003]["npi_reactivation_date"]) == "2021-07-08" and got[1000000003]["provider_last_name_legal_name"] == "Back"
    assert got[1000000004]["provider_last_name_legal_name"] == "NA"
    assert got[1000000004]["provider_business_mailing_address_postal_code"] == "02134"
    assert 1000000005 not in got and 1000000006 not in got
    assert got[1000000007]["provider_last_name_legal_name"] == "Seven" and str(got[1000000007]["npi_deactivation_date"]) == "2022-09-10"
    new_ids = sorted(r["id"] for k, r in got.items() if k in (1000000004, 1000000007))
    assert new_ids == [4, 5]


def test_initialize_loads_deactivations(spark):
    cleaned = P.clean_providers(feed(spark), initialize=True)
    out = P.load_providers(registry(spark), P.with_feed_order(cleaned, ledger(spark)), AS_OF)
    assert out.where(F.col("npi") == 1000000006).count() == 1


def test_file_by_file_equals_all_at_once(spark):
    reg, led, fd = registry(spark), ledger(spark), feed(spark)
    all_at_once = P.load_providers(reg, P.with_feed_order(P.clean_providers(fd), led), AS_OF)
    step = reg
    for url in ["https://h/f1_weekly.zip", "https://h/f2_weekly.zip"]:
        part = fd.where(F.col("source_url") == url)
        step = P.load_providers(step, P.with_feed_order(P.clean_providers(part), led), AS_OF).checkpoint()
    cols = [c for c in all_at_once.columns]
    assert collect(all_at_once, cols) == collect(step, cols)


def test_load_counts(spark):
    reg, led, fd = registry(spark), ledger(spark), feed(spark)
    counts = {r["source_url"]: r.asDict() for r in P.load_counts(reg, P.with_feed_order(P.clean_providers(fd), led), fd).collect()}
    f1 = counts["https://h/f1_weekly.zip"]
    assert (f1["checked"], f1["inserted"], f1["updated"], f1["patched"], f1["ignored"]) == (6, 2, 2, 1, 1)
    f2 = counts["https://h/f2_weekly.zip"]
    assert (f2["checked"], f2["patched"]) == (1, 1)


def test_rejects_and_conform(spark):
    fd = feed(spark).union(spark.createDataFrame(pd.DataFrame([feed_row("12x", "https://h/f1_weekly.zip", 9, "one")])[FEED_COLS]))
    rejects = P.reject_bad_rows(fd).collect()
    assert [(r["npi"], r["reason"]) for r in rejects] == [("12x", "npi")]
    conformed, bad = P.conform_to_registry(fd)
    assert conformed.count() == fd.count()
    assert sorted(r["failed_column"] for r in bad.collect()) == ["entity_type_code", "npi"]


def test_matches_row_by_row_replay(spark, odd_dir):
    """The fused one-shuffle load equals applying every cleaned row in order, one at a time."""
    reg = spark.read.parquet(os.path.join(odd_dir, "provider_registry.parquet"))
    led = spark.read.parquet(os.path.join(odd_dir, "feed_ledger.parquet"))
    fd = spark.read.parquet(os.path.join(odd_dir, "provider_feed.parquet"))
    cleaned = P.clean_providers(fd).withColumn("_v", F.xxhash64(*P.REGISTRY_DATA_COLS)).toPandas()
    order = led.where("environment = 'prod'").toPandas().groupby("url").id.min().to_dict()
    cleaned["_f"] = cleaned.source_url.map(lambda u: (order.get(u, 2**63 - 1), u))
    cleaned["_k"] = cleaned.is_deactivation.astype(int)
    cleaned = cleaned.sort_values(["_f", "_k", "row_number", "_v"], kind="stable")
    state = {r["npi"]: r for r in reg.toPandas().to_dict("records")}
    for r in cleaned.to_dict("records"):
        if pd.isna(r["npi"]):
            continue
        npi = int(r["npi"])
        if r["is_deactivation"]:
            if npi in state:
                state[npi].update({c: r[c] for c in P.DATE_COLS})
        elif npi in state:
            state[npi].update({c: r[c] for c in P.REGISTRY_DATA_COLS})
        else:
            state[npi] = {c: r[c] for c in P.REGISTRY_DATA_COLS}
    got = P.load_providers(reg, P.with_feed_order(P.clean_providers(fd), led), AS_OF).toPandas()
    expected = pd.DataFrame(list(state.values()))
    def as_text(v):
        return None if v is None or (not isinstance(v, str) and pd.isna(v)) else str(v)[:10]

    for frame in (got, expected):
        for c in P.DATE_COLS:
            frame[c] = frame[c].map(as_text)
        frame["entity_type_code"] = frame["entity_type_code"].map(lambda v: None if pd.isna(v) else int(v))
    from tests.helpers import rows
    assert rows(got, P.REGISTRY_DATA_COLS) == rows(expected, P.REGISTRY_DATA_COLS)


def _replay_inputs(spark, odd_dir):
    reg = spark.read.parquet(os.path.join(odd_dir, "provider_registry.parquet"))
    led = spark.read.parquet(os.path.join(odd_dir, "feed_ledger.parquet"))
    fd = spark.read.parquet(os.path.join(odd_dir, "provider_feed.parquet"))
    cleaned = P.clean_providers(fd).withColumn("_v", F.xxhash64(*P.REGISTRY_DATA_COLS)).toPandas()
    order = led.where("environment = 'prod'").toPandas().groupby("url").id.min().to_dict()
    cleaned["_f"] = cleaned.source_url.map(lambda u: (order.get(u, 2**63 - 1), u))
    return reg, led, fd, cleaned


def _key(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else (str(v)[:10] if hasattr(v, "year") else v)


def test_upsert_patch_bulk_and_counts_match_replay(spark, odd_dir):
    reg, led, fd, cleaned = _replay_inputs(spark, odd_dir)
    ordered = P.with_feed_order(P.clean_providers(fd), led)
    registry = {r["npi"]: r for r in reg.toPandas().to_dict("records")}
    rows = [r for r in cleaned.sort_values(["_f", "row_number", "_v"], kind="stable").to_dict("records") if not pd.isna(r["npi"])]

    # Plain upsert: the last row per npi overwrites every data column.
    expected = {k: dict(v) for k, v in registry.items()}
    for r in rows:
        expected.setdefault(int(r["npi"]), {}).update({c: r[c] for c in P.REGISTRY_DATA_COLS})
    got = {r["npi"]: r for r in P.upsert_providers(reg, ordered, AS_OF).collect()}
    assert set(got) == set(expected)
    for npi, e in expected.items():
        assert [_key(got[npi][c]) for c in P.REGISTRY_DATA_COLS if c != "npi"] == [_key(e[c]) for c in P.REGISTRY_DATA_COLS if c != "npi"]

    # Patch: only registered npis, only the four dates, from their last deactivation row.
    patched = {k: dict(v) for k, v in registry.items()}
    for r in rows:
        if r["is_deactivation"] and int(r["npi"]) in patched:
            patched[int(r["npi"])].update({c: r[c] for c in P.DATE_COLS})
    got = {r["npi"]: r for r in P.patch_deactivations(reg, ordered, AS_OF).collect()}
    assert set(got) == set(patched)
    for npi, e in patched.items():
        assert [_key(got[npi][c]) for c in P.DATE_COLS] == [_key(e[c]) for c in P.DATE_COLS]
        changed = any(_key(e[c]) != _key(registry[npi][c]) for c in P.DATE_COLS)
        assert (str(got[npi]["updated_at"]) == AS_OF) == changed

    # Bulk load: existing npis win; each new npi takes its first non-deactivation row, ids in source order.
    first = {}
    for r in rows:
        if not r["is_deactivation"] and int(r["npi"]) not in registry:
            first.setdefault(int(r["npi"]), r)
    got = {r["npi"]: r for r in P.bulk_load(reg, ordered, AS_OF).collect()}
    assert set(got) == set(registry) | set(first)
    assert all(got[k]["provider_last_name_legal_name"] == registry[k]["provider_last_name_legal_name"] for k in registry)
    new_ids = [got[k]["id"] for k in first]
    start = max(v["id"] for v in registry.values())
    assert new_ids == list(range(start + 1, start + 1 + len(first)))

    # Counts per file, from replaying rows in load order (upserts before deactivations within a file).
    present = set(registry)
    counts = {}
    for r in cleaned.assign(_k=cleaned.is_deactivation.astype(int)).sort_values(["_f", "_k", "row_number", "_v"], kind="stable").to_dict("records"):
        c = counts.setdefault(r["source_url"], {"checked": 0, "inserted": 0, "updated": 0, "patched": 0, "ignored": 0})
        c["checked"] += 1
        npi = None if pd.isna(r["npi"]) else int(r["npi"])
        if npi is None:
            c["ignored"] += 1
        elif r["is_deactivation"]:
            c["patched" if npi in present else "ignored"] += 1
        else:
            c["updated" if npi in present else "inserted"] += 1
            present.add(npi)
    got = {r["source_url"]: r.asDict() for r in P.load_counts(reg, ordered, fd).collect()}
    for url, c in counts.items():
        assert {k: got[url][k] for k in c} == c
