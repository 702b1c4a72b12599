"""Versions of providers, the registry in full width, and names that differ by a few characters."""

import random

import pytest
from pyspark.sql import functions as F
from masterkit.plans import catalogue, full_release
from masterkit.plans import providers as P
from masterkit.plans.common import source
from tests.helpers import collect

DAY = "2024-03-01 00:00:00"


def test_versions_are_the_states_after_each_file(spark, sf001):
    registry, feed, ledger = (source(spark, sf001, t) for t in ("provider_registry", "provider_feed", "feed_ledger"))
    ordered = P.with_feed_order(P.clean_providers(feed), ledger)
    history = P.provider_history(registry, ordered).checkpoint()
    assert collect(history.where("ended_by IS NULL"), P.REGISTRY_DATA_COLS) == collect(P.load_providers(registry, ordered, DAY), P.REGISTRY_DATA_COLS)
    # Each file alone, on the registry that the one before it left.
    files = [r.source_url for r in ordered.select("source_url", "_file_order").distinct().orderBy("_file_order").collect()]
    state = {r[0]: r[1:] for r in collect(registry, P.REGISTRY_DATA_COLS)}
    versions = [(npi, None, *row) for npi, row in state.items()]
    for file in files:
        registry = P.load_providers(registry, ordered.where(F.col("source_url") == file), DAY).checkpoint()
        now = {r[0]: r[1:] for r in collect(registry, P.REGISTRY_DATA_COLS)}
        versions += [(npi, file, *row) for npi, row in now.items() if state.get(npi) != row]
        state = now
    assert sorted(map(repr, versions)) == sorted(map(repr, collect(history, ["npi", "started_by", *P.REGISTRY_DATA_COLS[1:]])))
    numbers = history.groupBy("npi").agg(F.max("version").alias("last"), F.count_distinct("version").alias("different"), F.count("*").alias("n"))
    assert numbers.where("last <> n OR different <> n").count() == 0


def test_wide_registry_agrees_with_the_narrow_load(spark, sf001):
    registry, release = source(spark, sf001, "provider_registry"), source(spark, sf001, "provider_release")
    wide = full_release.load_wide_registry(registry, release, DAY).checkpoint()
    assert len(full_release.wide_columns(release)) == 84 and len(wide.columns) == 87
    feed = release.withColumnsRenamed({"Provider_Organization_Name_Legal_Business_Name": "provider_organization_name", "Line_Number": "row_number"})
    lines = P.clean_providers(feed.select(*P.FEED_TEXT_COLS, "row_number", F.lit("one").alias("source_url")))
    narrow = P.load_providers(registry, lines.withColumn("_file_order", F.lit(1)), DAY)
    renamed = wide.withColumnRenamed("provider_organization_name_legal_business_name", "provider_organization_name")
    assert collect(renamed, P.REGISTRY_DATA_COLS) == collect(narrow, P.REGISTRY_DATA_COLS)
    again = full_release.load_wide_registry(wide.withColumnRenamed("provider_organization_name_legal_business_name", "provider_organization_name"), release, DAY)
    assert collect(again.drop("updated_at")) == collect(wide.drop("updated_at"))
    grouped = full_release.in_groups(wide)
    sizes = {name: len(value) for name, value in grouped.first().asDict().items() if isinstance(value, list)}
    assert sizes == {"provider_name": 6, "provider_other": 9, "business_mailing_address": 8, "practice_location_address": 8, "authorized_official": 8, "taxonomy_code": 15, "taxonomy_switch": 15, "parent_organization": 2}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_products_for_names_without_a_match(spark):
    legacy = spark.createDataFrame([(1, "Ábrocin (20 mg) "), (2, "Zolex"), (3, "ABROCINE"), (4, None), (5, "(only this)"), (6, "Solitary")], "id long, name string")
    stored = spark.createDataFrame([(7, "abrocin"), (8, "Abrocinn"), (9, "ZOLEX"), (10, "Abrozin"), (11, None)], "id long, name string")
    found = catalogue.suggest_matches(legacy, stored)
    assert collect(found) == [(1, 7, "Ábrocin (20 mg) ", "abrocin", 0), (3, 7, "ABROCINE", "abrocin", 1), (3, 8, "ABROCINE", "Abrocinn", 1)]
