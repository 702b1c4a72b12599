"""Vocabulary catalogue: derive products from the drug vocabulary (brands with their ingredient lists, plus single
ingredients), extend it and its synonyms, and migrate a legacy product list onto it by normalised name.

The vocabulary graph is traversed with fixed joins (concept -> edge -> concept); there is no recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterkit.functions.accents import strip_accents
from masterkit.functions.scalars import contains_ci, match_key
from masterkit.operators.clean import project_with_defaults
from masterkit.operators.edits import texts_within
from masterkit.operators.ids import assign_ids, max_id
from masterkit.operators.relational import concat_distinct, count_rows, remap_foreign_key, skew_safe_join
from masterkit.plans.common import run_store, source
from masterkit.session import as_of_ts, now_as_of
from masterkit.sources.store import TableStore

VOCAB_SOURCE = "RXNORM"
BRAND, INGREDIENT = "BN", "IN"
TRADENAME = "has_tradename"
SYNONYM_RELATIONS = ("has_tradename", "precise_ingredient_of")
SYNONYM_TERM_TYPES = ("SY", "TMSY", "PIN", "IN")
GENERIC_NAME_WIDTH = 884
VACCINE_CATEGORY, VOCAB_CATEGORY, UNKNOWN_CATEGORY = 8, 1, 5
# Collation for legacy-name matching: case and accents ignored.
MATCH_COLLATION = "UNICODE_CI_AI"
CATALOGUE_COLS = ["id", "name", "generic_name", "rxcui_id", "source", "product_category_id", "is_generic",
                  "description", "creator_id", "updater_id"]
SNAPSHOT_LINKS = "snapshot_products"
# Tables the one-time migration expects to be empty.
MIGRATION_TARGETS = ("products", "products_to_product", "product_synonyms", "user_products")


def filter_concepts(concepts: DataFrame, source_name: str = VOCAB_SOURCE, term_types=(BRAND, INGREDIENT), no_commas: bool = True) -> DataFrame:
    """Vocabulary atoms of one source and some term types, optionally without commas in the name; exact comparison."""
    cond = (F.col("sab") == source_name) & F.col("tty").isin(list(term_types))
    if no_commas:
        cond = cond & ~F.col("str").contains(",")
    return concepts.where(cond)


def related_concepts(concepts: DataFrame, edges: DataFrame, seeds: DataFrame, relations=SYNONYM_RELATIONS,
                     term_types=SYNONYM_TERM_TYPES) -> DataFrame:
    """One row per (edge, target atom): edges from a seed concept with a chosen relation, to atoms of chosen types."""
    e = edges.where(F.col("rela").isin(list(relations))).select(
        F.col("rxcui1").alias("seed_rxcui"), "rela", F.col("rxcui2").alias("target_rxcui")
    )
    e = e.join(seeds.select(F.col("rxcui").alias("seed_rxcui")).distinct(), "seed_rxcui", "left_semi")
    atoms = filter_concepts(concepts, VOCAB_SOURCE, term_types, no_commas=False).select(
        F.col("rxcui").alias("target_rxcui"), F.col("rxaui").alias("target_rxaui"), F.col("tty").alias("target_tty"),
        F.col("str").alias("target_str"),
    )
    return e.join(atoms, "target_rxcui", "inner").select("seed_rxcui", "rela", "target_rxcui", "target_rxaui", "target_tty", "target_str")


def brand_ingredient_lists(concepts: DataFrame, edges: DataFrame, max_len: int = GENERIC_NAME_WIDTH) -> DataFrame:
    """Per brand (no comma in its name), its distinct ingredient names in binary order, joined by ', ' and cut."""
    brands = filter_concepts(concepts, VOCAB_SOURCE, [BRAND]).select("rxcui").distinct()
    links = related_concepts(concepts, edges, brands, [TRADENAME], [INGREDIENT])
    lists = concat_distinct(links.select(F.col("seed_rxcui").alias("rxcui"), "target_str"), ["rxcui"], "target_str",
                            ", ", max_len, "generic_name")
    return lists.select("rxcui", "generic_name", F.col("generic_name_count").alias("ingredient_count"),
                        F.col("generic_name_truncated").alias("truncated"))


def build_catalogue(concepts: DataFrame, edges: DataFrame, creator_id: int = 0, max_len: int = GENERIC_NAME_WIDTH) -> DataFrame:
    """Catalogue rows without ids: brands with their ingredient lists (is_generic 0) and ingredients (is_generic 1)."""
    brand_names = filter_concepts(concepts, VOCAB_SOURCE, [BRAND]).groupBy("rxcui").agg(F.min("str").alias("name"))
    lists = brand_ingredient_lists(concepts, edges, max_len)
    brands = brand_names.join(lists, "rxcui", "inner").select(
        "name", "generic_name", F.col("rxcui").alias("rxcui_id"), F.lit(0).alias("is_generic")
    )
    ingredients = filter_concepts(concepts, VOCAB_SOURCE, [INGREDIENT]).select(
        F.col("str").alias("name"), F.col("str").alias("generic_name"), F.col("rxcui").alias("rxcui_id"), F.lit(1).alias("is_generic")
    )
    rows = brands.unionByName(ingredients).withColumns(
        {
            "source": F.lit(VOCAB_SOURCE),
            "product_category_id": F.lit(VOCAB_CATEGORY),
            "description": F.lit(None).cast("string"),
            "creator_id": F.lit(creator_id),
            "updater_id": F.lit(creator_id),
        }
    )
    return rows.select(*[c for c in CATALOGUE_COLS if c != "id"]).distinct()


def tag_vaccines(catalogue: DataFrame, keyword: str = "vaccine", category: int = VACCINE_CATEGORY) -> DataFrame:
    """Category 8 for products whose name or generic name mentions the keyword in any case."""
    hit = contains_ci("name", keyword) | contains_ci("generic_name", keyword)
    return catalogue.withColumn("product_category_id", F.when(hit, F.lit(category)).otherwise(F.col("product_category_id")))


def with_catalogue_ids(rows: DataFrame, start_after: int) -> DataFrame:
    return assign_ids(rows, ["rxcui_id", "is_generic", "name", "generic_name"], start_after).select(*CATALOGUE_COLS)


def _name_match_key(c: str):
    key = F.collate(match_key(c), MATCH_COLLATION)
    return F.when(match_key(c) != "", key)


def unmatched_rows(legacy: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Legacy rows whose name matches no catalogue name after ``match_key`` (NULL or empty names never match)."""
    names = catalogue.select(_name_match_key("name").alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    keyed = legacy.withColumn("_lk", _name_match_key("name"))
    return keyed.join(names, keyed["_lk"] == names["_ck"], "left_anti").drop("_lk")


def build_crosswalk(legacy: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (catalogue id, legacy id) pair whose names match after ``match_key``; may be many-to-many, also for a name that
    holds a large share of both tables."""
    cat = catalogue.select(F.col("id").alias("new_id"), F.col("name").alias("catalogue_name"), _name_match_key("name").alias("_ck"))
    leg = legacy.select(F.col("id").alias("old_id"), F.col("name").alias("legacy_name"), _name_match_key("name").alias("_lk"))
    return skew_safe_join(cat, leg, "_ck", "_lk", "inner", left_salt=["new_id"], right_salt=["old_id"]).select("new_id", "old_id", "legacy_name", "catalogue_name")


def suggest_matches(legacy: DataFrame, catalogue: DataFrame, edits: int = 2) -> DataFrame:
    """For ``legacy`` products that match no catalogue name, the catalogue products with the nearest names, for people to review.

    Names compare without bracketed parts, case, accents and the characters that ``match_key`` drops, and may differ by ``edits``
    characters. Products with no name left have no neighbours; those at equal distance are all listed.
    """
    plain = F.lower(match_key(F.regexp_replace("name", r"\([^)]*\)", "")))
    old, new = (side.select("id", "name", strip_accents(plain).alias("text")).where("text <> ''") for side in (unmatched_rows(legacy, catalogue), catalogue))
    near = texts_within(old, new, edits)
    least = near.groupBy("left_text").agg(F.min("distance").alias("distance"))
    old = old.select(F.col("id").alias("old_id"), F.col("name").alias("legacy_name"), F.col("text").alias("left_text"))
    new = new.select(F.col("id").alias("new_id"), F.col("name").alias("catalogue_name"), F.col("text").alias("right_text"))
    found = near.join(least, ["left_text", "distance"]).join(old, "left_text").join(new, "right_text")
    return found.select("old_id", "new_id", "legacy_name", "catalogue_name", "distance")


def migrate_catalogue(legacy: DataFrame, concepts: DataFrame, edges: DataFrame, creator_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """The migrated catalogue and its crosswalk.

    Unmatched legacy rows keep their ids as user products; vocabulary rows get fresh ids above the greatest legacy id.
    The crosswalk pairs each vocabulary row with the legacy rows its name matches.
    """
    vocab = build_catalogue(concepts, edges).withColumns({"creator_id": F.lit(creator_id), "updater_id": F.lit(creator_id)})
    vocab = with_catalogue_ids(vocab, max_id((legacy, "id")))
    users = unmatched_rows(legacy, vocab).select(
        "id", "name", "generic_name", F.lit("0").alias("rxcui_id"), F.lit("USER").alias("source"),
        F.lit(UNKNOWN_CATEGORY).alias("product_category_id"), F.lit(None).cast("int").alias("is_generic"),
        F.lit("").alias("description"), F.lit(creator_id).alias("creator_id"), F.lit(creator_id).alias("updater_id"),
    )
    return users.unionByName(vocab), build_crosswalk(legacy, vocab)


def count_guard(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the migration's target tables; ``ensure_empty`` stops the migration if any holds rows."""
    return count_rows(tables)


def ensure_empty(guard: DataFrame) -> None:
    busy = [r["table_name"] for r in guard.where(F.col("rows") > 0).select("table_name").collect()]
    if busy:
        raise RuntimeError(f"catalogue migration is for empty targets only; these hold rows: {busy}")


def rewrite_links(links: DataFrame, crosswalk: DataFrame, as_of: str, creator_id: int = 1) -> DataFrame:
    """Point the product ids of all link tables at catalogue ids (lowest new id, one hop) with the migration's audit defaults.

    ``links`` has the rows of all tables, told apart by ``link_table``. Ids without a pair stay, NULL ones too. Snapshots count
    as made by the migration; other links keep their creator if they have one.
    """
    own_creator = F.when(F.col("link_table") != SNAPSHOT_LINKS, F.col("creator_id"))
    pointed = remap_foreign_key(links, "product_id", crosswalk).withColumn("creator_id", own_creator)
    return project_with_defaults(
        pointed, {c: c for c in links.columns}, defaults={"creator_id": F.lit(creator_id), "created_at": as_of_ts(as_of)},
        constants={"updater_id": F.lit(creator_id), "updated_at": as_of_ts(as_of)})


def extend_catalogue(products: DataFrame, concepts: DataFrame, edges: DataFrame) -> DataFrame:
    """New vocabulary rows whose concept is not in ``products`` yet, vaccines tagged, ids above the existing ones."""
    rows = build_catalogue(concepts, edges)
    existing = products.select("rxcui_id").distinct()
    new = tag_vaccines(rows.join(existing, "rxcui_id", "left_anti"))
    return with_catalogue_ids(new, max_id((products, "id")))


def catalogue_synonyms(catalogue: DataFrame, concepts: DataFrame, edges: DataFrame, creator_id: int = 0) -> DataFrame:
    """Synonym atoms of catalogue brands (is_generic 0) through trade-name and precise-ingredient relations."""
    seeds = catalogue.where(F.col("is_generic") == 0).select(F.col("rxcui_id").alias("rxcui"))
    links = related_concepts(concepts, edges, seeds)
    return links.select(F.col("seed_rxcui").alias("rxcui_id"), F.col("target_str").alias("synonym"), F.lit(creator_id).alias("creator_id"))


def extend_synonyms(synonyms: DataFrame, catalogue: DataFrame, concepts: DataFrame, edges: DataFrame) -> DataFrame:
    """Synonyms for catalogue brands that have none yet; duplicates stay."""
    new = catalogue_synonyms(catalogue, concepts, edges)
    return new.join(synonyms.select("rxcui_id").distinct(), "rxcui_id", "left_anti")


# ---------------------------------------------------------------- jobs


def _vocab(spark, root):
    return source(spark, root, "vocab_concepts"), source(spark, root, "vocab_edges")


def filter_concepts_job(spark: SparkSession, root: str) -> DataFrame:
    concepts, _ = _vocab(spark, root)
    return filter_concepts(concepts).select("rxcui", "rxaui", "sab", "tty", "str")


def related_concepts_job(spark: SparkSession, root: str) -> DataFrame:
    concepts, edges = _vocab(spark, root)
    seeds = filter_concepts(concepts, VOCAB_SOURCE, [BRAND], no_commas=False)
    return related_concepts(concepts, edges, seeds)


def brand_synonyms_job(spark: SparkSession, root: str) -> DataFrame:
    concepts, edges = _vocab(spark, root)
    seeds = filter_concepts(concepts, VOCAB_SOURCE, [BRAND], no_commas=False)
    out = related_concepts(concepts, edges, seeds).select(
        F.col("seed_rxcui").alias("rxcui_id"), F.col("target_str").alias("synonym"), F.lit(0).alias("creator_id")
    )
    return run_store(spark, "brand_synonyms").write(out, "product_synonyms")


def brand_ingredient_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_ingredient_lists(*_vocab(spark, root))


def build_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    out = with_catalogue_ids(build_catalogue(*_vocab(spark, root)), 0)
    return run_store(spark, "build_catalogue").write(out, "products")


def tag_vaccines_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_vaccines(build_catalogue(*_vocab(spark, root))).select("rxcui_id", "name", "is_generic", "product_category_id")


def match_key_job(spark: SparkSession, root: str) -> DataFrame:
    legacy = source(spark, root, "legacy_products")
    return legacy.select("id", match_key("name").alias("name_key"), match_key("generic_name").alias("generic_key"))


def unmatched_legacy_products_job(spark: SparkSession, root: str) -> DataFrame:
    legacy = source(spark, root, "legacy_products")
    out = unmatched_rows(legacy, build_catalogue(*_vocab(spark, root)))
    return out.select("id", "name", "generic_name", "drug_type", "created_by", "created_date")


def _migration(spark, root):
    legacy = source(spark, root, "legacy_products")
    catalogue, crosswalk = migrate_catalogue(legacy, *_vocab(spark, root))
    return legacy, catalogue, crosswalk


def build_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    _, _, crosswalk = _migration(spark, root)
    return crosswalk


def remap_legacy_ids_job(spark: SparkSession, root: str) -> DataFrame:
    legacy, _, crosswalk = _migration(spark, root)
    ids = legacy.select(F.col("id").alias("old_id"), F.col("id").alias("new_id"))
    return remap_foreign_key(ids, "new_id", crosswalk, mapped_col="mapped").select("old_id", "new_id", "mapped")


def migrate_catalogue_job(spark: SparkSession, root: str, as_of: str | None = None, store: TableStore | None = None) -> DataFrame:
    """The one-time migration: check that the targets in ``store`` are empty, write catalogue and crosswalk, rewrite the link
    tables once."""
    store = run_store(spark, "migrate_catalogue", store)
    targets = {name: store.read(name) if store.exists(name) else None for name in MIGRATION_TARGETS}
    present = {k: v for k, v in targets.items() if v is not None}
    if present:
        ensure_empty(count_guard(present))
    _, catalogue, crosswalk = _migration(spark, root)
    written = store.write(catalogue, "products")
    xwalk = store.write(crosswalk.select("new_id", "old_id"), "products_to_product")
    store.write(rewrite_links(source(spark, root, "product_links"), xwalk, as_of or now_as_of()), "product_links")
    return written.select(*CATALOGUE_COLS)


def vocabulary_products(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalogue's products that come from the vocabulary."""
    return source(spark, root, "catalogue_products").where(F.col("source") == VOCAB_SOURCE)


def link_table_rewrite_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Point all links from legacy products to the products of the stored catalogue that have their names."""
    store = run_store(spark, "link_table_rewrite")
    crosswalk = build_crosswalk(source(spark, root, "legacy_products"), vocabulary_products(spark, root))
    xwalk = store.write(crosswalk.select("new_id", "old_id"), "products_to_product")
    return store.write(rewrite_links(source(spark, root, "product_links"), xwalk, as_of or now_as_of()), "product_links")


def suggest_catalogue_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return suggest_matches(source(spark, root, "legacy_products"), vocabulary_products(spark, root))


def extend_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalogue with the vocabulary's concepts that it lacks."""
    existing = source(spark, root, "catalogue_products").select(*CATALOGUE_COLS)
    return run_store(spark, "extend_catalogue").write(existing.unionByName(extend_catalogue(existing, *_vocab(spark, root))), "products")


def extend_synonyms_job(spark: SparkSession, root: str) -> DataFrame:
    """The synonyms of the stored catalogue, and new ones for its brands that have none."""
    catalogue = source(spark, root, "catalogue_products")
    known = catalogue.select("rxcui_id", F.inline("synonyms")).select("rxcui_id", "synonym", "creator_id")
    return run_store(spark, "extend_synonyms").write(known.unionByName(extend_synonyms(known, catalogue, *_vocab(spark, root))), "product_synonyms")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

CONCEPT_FILTER_SQL = """
SELECT rxcui, rxaui, sab, tty, str FROM vocab_concepts
WHERE sab = 'RXNORM' AND tty IN ('BN', 'IN') AND str NOT LIKE '%,%'
"""

RELATED_CONCEPTS_SQL = """
SELECT e.rxcui1 AS seed_rxcui, e.rela, e.rxcui2 AS target_rxcui, c.rxaui AS target_rxaui, c.tty AS target_tty,
       c.str AS target_str
FROM vocab_edges e JOIN vocab_concepts c ON c.rxcui = e.rxcui2
WHERE e.rela IN ('has_tradename', 'precise_ingredient_of') AND c.sab = 'RXNORM' AND c.tty IN ('SY', 'TMSY', 'PIN', 'IN')
  AND e.rxcui1 IN (SELECT rxcui FROM vocab_concepts WHERE sab = 'RXNORM' AND tty = 'BN')
"""

BRAND_INGREDIENT_LISTS_SQL = """
WITH b AS (SELECT DISTINCT rxcui FROM vocab_concepts WHERE sab = 'RXNORM' AND tty = 'BN' AND str NOT LIKE '%,%'),
i AS (SELECT DISTINCT b.rxcui, c.str FROM b JOIN vocab_edges e ON e.rxcui1 = b.rxcui AND e.rela = 'has_tradename'
      JOIN vocab_concepts c ON c.rxcui = e.rxcui2 AND c.sab = 'RXNORM' AND c.tty = 'IN' WHERE c.str IS NOT NULL),
g AS (SELECT rxcui, string_agg(str, ', ' ORDER BY str COLLATE C) AS full_list, count(*) AS n FROM i GROUP BY rxcui)
SELECT rxcui, substr(full_list, 1, 884) AS generic_name, n AS ingredient_count, length(full_list) > 884 AS truncated FROM g
"""

MATCH_KEYS_SQL = """
SELECT id,
  translate(name, ' –/%-''".()+,#!;@&*:=', '') AS name_key,
  translate(generic_name, ' –/%-''".()+,#!;@&*:=', '') AS generic_key
FROM legacy_products
"""


def catalogue_count_guard_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the migration targets before and after one migration into a fresh store; a second migration is refused."""
    store = run_store(spark, "catalogue_count_guard")

    def counts(stage: str) -> DataFrame:
        tables = {n: store.read(n) if store.exists(n) else spark.range(0) for n in MIGRATION_TARGETS}
        return count_guard(tables).withColumn("stage", F.lit(stage))

    before = store.write(counts("before"), "guard_before")
    ensure_empty(before)
    legacy, catalogue, crosswalk = _migration(spark, root)
    store.write(catalogue, "products")
    store.write(crosswalk.select("new_id", "old_id"), "products_to_product")
    after = store.write(counts("after"), "guard_after")
    try:
        ensure_empty(after)
        allowed = True
    except RuntimeError:
        allowed = False
    return before.unionByName(after).withColumn("migration_allowed", F.when(F.col("stage") == "before", F.lit(True)).otherwise(F.lit(allowed)))

_CATALOGUE_NAMES_SQL = """
b AS (SELECT rxcui, min(str) AS name FROM vocab_concepts WHERE sab = 'RXNORM' AND tty = 'BN' AND str NOT LIKE '%,%' GROUP BY rxcui),
i AS (SELECT DISTINCT b.rxcui, c.str FROM b JOIN vocab_edges e ON e.rxcui1 = b.rxcui AND e.rela = 'has_tradename'
      JOIN vocab_concepts c ON c.rxcui = e.rxcui2 AND c.sab = 'RXNORM' AND c.tty = 'IN' WHERE c.str IS NOT NULL),
g AS (SELECT rxcui, substr(string_agg(str, ', ' ORDER BY str COLLATE C), 1, 884) AS generic_name FROM i GROUP BY rxcui),
cat AS (SELECT DISTINCT b.name, g.generic_name, b.rxcui AS rxcui_id, 0 AS is_generic FROM b JOIN g USING (rxcui)
        UNION SELECT DISTINCT str, str, rxcui, 1 FROM vocab_concepts WHERE sab = 'RXNORM' AND tty = 'IN' AND str NOT LIKE '%,%')
"""

VACCINE_TAGS_SQL = "WITH " + _CATALOGUE_NAMES_SQL + """
SELECT rxcui_id, name, is_generic,
       CASE WHEN lower(name) LIKE '%vaccine%' OR lower(generic_name) LIKE '%vaccine%' THEN 8 ELSE 1 END AS product_category_id
FROM cat
"""

# Legacy names match catalogue names on the match key, ignoring case and accents.
UNMATCHED_LEGACY_SQL = "WITH " + _CATALOGUE_NAMES_SQL + """,
keys AS (SELECT DISTINCT strip_accents(lower(translate(name, ' –/%-''".()+,#!;@&*:=', ''))) AS k FROM cat
         WHERE translate(name, ' –/%-''".()+,#!;@&*:=', '') <> '')
SELECT id, name, generic_name, drug_type, created_by, created_date FROM legacy_products l
WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.k = strip_accents(lower(translate(l.name, ' –/%-''".()+,#!;@&*:=', ''))))
   OR l.name IS NULL OR translate(l.name, ' –/%-''".()+,#!;@&*:=', '') = ''
"""
