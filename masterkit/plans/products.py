"""Customer product table: collapse an old product table onto the product master and push master name changes into
it with history. Updates only: products are never inserted from the master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterkit.operators.clean import evolve_schema
from masterkit.operators.delta import DeltaSpec, key_status
from masterkit.operators.keys import KeyPart, key_condition, key_names, with_key_columns
from masterkit.operators.relational import one_row_per_key, overwrite_from
from masterkit.plans.common import run_store, source
from masterkit.session import as_of_date, now_as_of

NAME_COLS = ["proprietaryname", "nonproprietaryname"]
# A product's master key is its id and its type, whose case and trailing spaces vary; it is compared in the form ``type_key``.
PRODUCT_KEYS = ["master_id", "type_key"]
# Product rows compare with the product master on the key and both names.
PRODUCT_DELTA = DeltaSpec(keys=(KeyPart("master_id"), KeyPart("type_key")), compare=(*PRODUCT_KEYS, *NAME_COLS))


def with_type_key(df: DataFrame) -> DataFrame:
    return df.withColumn("type_key", F.lower(F.rtrim("master_type")))


def merge_products(old: DataFrame, product_master: DataFrame, take_master_names: bool = True) -> DataFrame:
    """One product per (master_id, master_type), lowest id first; ``name``/``generic_name`` become
    ``proprietaryname``/``nonproprietaryname``, then names are taken from the product master (NULLs included).

    Products without a master key are passed through one by one rather than collapsed into a single row.
    """
    old, no_key = with_type_key(old), F.col("master_id").isNull() | F.col("master_type").isNull()
    collapsed = one_row_per_key(old.where(~no_key), PRODUCT_DELTA.keys, ["id"]).unionByName(old.where(no_key))
    renamed = evolve_schema(collapsed, change={"name": ("proprietaryname", None), "generic_name": ("nonproprietaryname", None)})
    if take_master_names:
        renamed = overwrite_from(renamed, with_type_key(product_master), PRODUCT_KEYS, NAME_COLS)
    return renamed.drop("type_key")


def delta_products(product_master: DataFrame, products: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Push changed master names into existing products: (current products, history rows, counts).

    A product key is changed when its product-master row equals no product row on key and names. Every product row
    of a changed key is archived (``rx_id`` = its id, ``end_date`` = run date) and replaced by the same row, same id,
    with the master's names and ``eff_date`` = run date. Keys missing from either side are left alone.
    """
    # One name pair for each key: compared with all pairs, a key with several would count as changed on every run.
    columns, products = products.columns, with_type_key(products)
    pm = with_type_key(product_master).groupBy(*PRODUCT_KEYS).agg(F.min(F.struct(*NAME_COLS)).alias("_n")).select(*PRODUCT_KEYS, "_n.*")
    status = key_status(pm, products, PRODUCT_DELTA)
    changed = status.where(F.col("changed")).select(*key_names(PRODUCT_DELTA.keys, "_k"))
    pk = with_key_columns(products, PRODUCT_DELTA.keys, "_k")
    ck = changed.select(*[F.col(n).alias(n.replace("_k", "_r")) for n in key_names(PRODUCT_DELTA.keys, "_k")])
    hit = pk.join(ck, key_condition(pk, ck, PRODUCT_DELTA.keys), "left_semi").drop(*key_names(PRODUCT_DELTA.keys, "_k"))
    kept = pk.join(ck, key_condition(pk, ck, PRODUCT_DELTA.keys), "left_anti").drop(*key_names(PRODUCT_DELTA.keys, "_k"))
    updated = overwrite_from(hit, pm, PRODUCT_KEYS, NAME_COLS).withColumn("eff_date", as_of_date(as_of))
    history = hit.select(*columns).withColumnRenamed("id", "rx_id").withColumn("end_date", as_of_date(as_of))
    counts = status.agg(
        F.count(F.when(F.col("stage_rows") > 0, 1)).alias("checked"),
        F.count(F.when(F.col("changed"), 1)).alias("changed_keys"),
        F.coalesce(F.sum(F.when(F.col("changed"), F.col("master_rows"))), F.lit(0)).alias("updated_rows"),
    )
    return kept.select(*columns).unionByName(updated.select(*columns)), history, counts


# ---------------------------------------------------------------- jobs


def _product_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The products that customers keep, and the product master with its names in the master's own columns."""
    tables = source(spark, root, "product_tables")
    master = tables.where("product_table = 'product_master'")
    master = master.select("master_id", "master_type", F.col("name").alias("proprietaryname"), F.col("generic_name").alias("nonproprietaryname"))
    return tables.where("product_table = 'customer_products'").drop("product_table"), master


def merge_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the customers' products as one product for each master key, with the master's names."""
    return run_store(spark, "merge_products").write(merge_products(*_product_tables(spark, root)), "product")


def delta_products_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Push changed names of the product master into the customers' products; writes them, their history and the counts."""
    products, master = _product_tables(spark, root)
    products = merge_products(products, master, take_master_names=False)
    current, history, counts = delta_products(master, products, as_of or now_as_of())
    store = run_store(spark, "delta_products")
    store.append(history, "product_archive")
    store.write(counts, "product_delta_counts")
    return store.write(current, "product")
