"""Catalogue, links and customer products of the stored tables, against plain loops over their rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from masterkit.plans import catalogue, products
from tests.helpers import collect

DAY = "2024-01-01 00:00:00"


def test_links_point_to_the_lowest_catalogue_product(spark):
    links = [(1, "rep_products", 10, None, None), (2, "rep_products", 11, 5, DAY), (3, "snapshot_products", 10, 5, None), (4, "company_products", None, None, None), (5, "import_mappings", 30, 7, None)]
    table = spark.createDataFrame(links, "id long, link_table string, product_id long, creator_id int, created_at string").withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    # Catalogue ids overlap with legacy ids, so an id must be looked up once only.
    crosswalk = spark.createDataFrame([(30, 10), (20, 10), (40, 30)], "new_id long, old_id long")
    out = catalogue.rewrite_links(table, crosswalk, "2024-02-02 00:00:00")
    assert collect(out, ["id", "product_id", "creator_id", "updater_id"]) == [(1, 20, 1, 1), (2, 11, 5, 1), (3, 20, 1, 1), (4, None, 1, 1), (5, 40, 7, 1)]
    assert out.where("created_at IS NULL OR updated_at IS NULL").count() == 0


def test_stored_links_follow_the_catalogue(spark, sf001):
    names, legacy = defaultdict(list), {}
    for r in catalogue.vocabulary_products(spark, sf001).select("id", catalogue.match_key("name").alias("k")).collect():
        names[(r.k or "").lower()].append(r.id)
    for r in spark.read.parquet(f"{sf001}/legacy_products.parquet").select("id", catalogue.match_key("name").alias("k")).collect():
        if r.k and (r.k.lower()) in names:
            legacy[r.id] = min(names[r.k.lower()])
    given = spark.read.parquet(f"{sf001}/product_links.parquet").collect()
    out = {r.id: r.product_id for r in catalogue.link_table_rewrite_job(spark, sf001, DAY).collect()}
    assert out == {r.id: legacy.get(r.product_id, r.product_id) for r in given} and any(legacy.get(r.product_id) for r in given)


def test_catalogue_gains_each_missing_concept(spark, sf001):
    before = spark.read.parquet(f"{sf001}/catalogue_products.parquet")
    after = catalogue.extend_catalogue_job(spark, sf001)
    assert collect(after.join(before.select("id"), "id", "left_semi")) == collect(before.select(*catalogue.CATALOGUE_COLS))
    new = after.join(before.select("id"), "id", "left_anti")
    whole = catalogue.build_catalogue(spark.read.parquet(f"{sf001}/vocab_concepts.parquet"), spark.read.parquet(f"{sf001}/vocab_edges.parquet"))
    known = {r.rxcui_id for r in before.select("rxcui_id").collect()}
    assert collect(new, ["rxcui_id", "name"]) == [r for r in collect(whole, ["rxcui_id", "name"]) if str(r[0]) not in known] != []
    assert new.agg(F.min("id")).first()[0] > before.agg(F.max("id")).first()[0] and new.select("id").distinct().count() == new.count()


def test_only_brands_without_synonyms_gain_some(spark, sf001):
    table = spark.read.parquet(f"{sf001}/catalogue_products.parquet").collect()
    have = {r.rxcui_id for r in table if r.synonyms}
    bare = {r.rxcui_id for r in table if r.is_generic == 0} - have
    out = catalogue.extend_synonyms_job(spark, sf001).collect()
    assert sum(r.rxcui_id in have for r in out) == sum(len(r.synonyms) for r in table)
    assert {r.rxcui_id for r in out} - have <= bare and {r.rxcui_id for r in out} - have


def test_customer_products_take_master_names(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/product_tables.parquet").orderBy("id").collect()
    master = {(r.master_id, r.master_type.lower()): (r.name, r.generic_name) for r in rows if r.product_table == "product_master" and r.master_type}
    first, want = set(), []
    for r in rows:
        if r.product_table == "customer_products":
            key = (r.master_id, r.master_type and r.master_type.lower())
            if None in key or key not in first:
                want.append((r.id, *master.get(key, (r.name, r.generic_name))))
            first.add(key)
    columns = ["id", "proprietaryname", "nonproprietaryname"]
    assert sorted(map(tuple, products.merge_products_job(spark, sf001).select(*columns).collect())) == want
    # Products of one key that differ from the master get its names; the others are as they were.
    assert sorted(map(tuple, products.delta_products_job(spark, sf001, DAY).select(*columns).collect())) == want
