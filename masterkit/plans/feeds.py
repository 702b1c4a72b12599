"""The feed ledger: which release files have landed, which are imported, and which are ready next.

Ledger ids rise with ``created_at``. The high-water mark of a (period, environment) is its greatest imported id;
files at or below it are never picked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masterkit.functions.scalars import classify_feed_file, file_name
from masterkit.operators.ids import assign_ids, max_id
from masterkit.plans.common import run_store, source
from masterkit.session import as_of_ts, now_as_of

LEDGER_COLS = ["id", "url", "environment", "imported", "attempts", "period", "created_at", "updated_at"]
PENDING_LIMIT = 6


def high_water_mark(ledger: DataFrame) -> DataFrame:
    """Greatest imported id per (period, environment), or 0 when none is imported."""
    return ledger.groupBy("period", "environment").agg(
        F.coalesce(F.max(F.when(F.col("imported"), F.col("id"))), F.lit(0)).cast("long").alias("high_water_id")
    )


def pending_files(ledger: DataFrame, limit: int | None = PENDING_LIMIT) -> DataFrame:
    """Files ready to import per (period, environment): the newest ``limit`` unimported rows above the mark, oldest first.

    Unimported rows at or below the mark, and candidates beyond the limit, are listed as passed over
    (``position`` NULL). ``limit=None`` takes every candidate. Each task sends only its newest ``limit`` candidates of a
    group to be ranked; all other rows are passed over without a sort.
    """
    group = ["period", "environment"]
    rows = ledger.where(~F.col("imported")).join(high_water_mark(ledger), group)
    newest = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("created_at").desc(), F.col("id").desc()))
    chosen = rows.where(F.col("id") > F.col("high_water_id")).select("id", *group, newest.alias("newest"))
    if limit is not None:
        chosen = chosen.where(F.col("newest") <= limit)
    position = F.max("newest").over(Window.partitionBy(*group)) - F.col("newest") + 1
    listed = rows.join(chosen.select("id", position.cast("int").alias("position")), "id", "left")
    return listed.select("id", "url", *group, "position", F.col("position").isNull().alias("passed_over"))


def latest_pending_file(ledger: DataFrame, period: str = "m") -> DataFrame:
    """Per environment, the single newest unimported file of ``period`` above its mark."""
    p = pending_files(ledger.where(F.col("period") == period), limit=1)
    chosen = p.where(F.col("position") == 1).select("id", "environment")
    return chosen.join(ledger.select("id", "url", "created_at"), "id").select("environment", "id", "url", "created_at")


def register_files(ledger: DataFrame, urls: DataFrame, environment: str, as_of: str) -> DataFrame:
    """Add unseen (url, environment) pairs as unimported, with their period; ids above the greatest, in url order."""
    seen = ledger.where(F.col("environment") == environment).select("url")
    new = urls.select("url").where(F.col("url").isNotNull()).distinct().join(seen, "url", "left_anti")
    new = new.select(
        "url", F.lit(environment).alias("environment"), F.lit(False).alias("imported"), F.lit(0).alias("attempts"),
        classify_feed_file("url").alias("period"), as_of_ts(as_of).alias("created_at"), as_of_ts(as_of).alias("updated_at"),
    )
    with_ids = assign_ids(new, ["url"], max_id((ledger, "id")))
    return ledger.select(*LEDGER_COLS).unionByName(with_ids.select(*LEDGER_COLS))


def mark_imported(ledger: DataFrame, applied_urls: DataFrame, as_of: str, environment: str = "prod") -> DataFrame:
    """Ledger rows of ``environment`` whose url was applied: imported, one more attempt, stamped; others unchanged."""
    done = applied_urls.select(F.col("url").alias("_done")).distinct()
    j = ledger.join(done, (ledger["url"] == done["_done"]) & (ledger["environment"] == F.lit(environment)), "left")
    hit = F.col("_done").isNotNull()
    return j.select(
        "id", "url", "environment",
        F.when(hit, F.lit(True)).otherwise(F.col("imported")).alias("imported"),
        F.when(hit, F.col("attempts") + 1).otherwise(F.col("attempts")).cast("int").alias("attempts"),
        "period", "created_at",
        F.when(hit, as_of_ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def classify_files(ledger: DataFrame) -> DataFrame:
    urls = ledger.select("url").distinct()
    return urls.select("url", file_name("url").alias("file_name"), classify_feed_file("url").alias("period"))


# ---------------------------------------------------------------- jobs


def feed_high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    return high_water_mark(source(spark, root, "feed_ledger"))


def pending_feed_files_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_files(source(spark, root, "feed_ledger"))


def latest_pending_monthly_file_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_pending_file(source(spark, root, "feed_ledger"), "m")


def register_feed_files_job(spark: SparkSession, root: str, environment: str = "prod", as_of: str | None = None) -> DataFrame:
    urls = source(spark, root, "provider_feed").select(F.col("source_url").alias("url"))
    out = register_files(source(spark, root, "feed_ledger"), urls, environment, as_of or now_as_of())
    return run_store(spark, "register_feed_files").write(out, "feed_ledger")


def mark_files_imported_job(spark: SparkSession, root: str, environment: str = "prod", as_of: str | None = None) -> DataFrame:
    urls = source(spark, root, "provider_feed").select(F.col("source_url").alias("url"))
    out = mark_imported(source(spark, root, "feed_ledger"), urls, as_of or now_as_of(), environment)
    return run_store(spark, "mark_files_imported").write(out, "feed_ledger")


def classify_feed_files_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_files(source(spark, root, "feed_ledger"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

HIGH_WATER_MARK_SQL = """
SELECT period, environment, coalesce(max(CASE WHEN imported THEN id END), 0) AS high_water_id
FROM feed_ledger GROUP BY period, environment
"""

FEED_PERIODS_SQL = """
SELECT url, regexp_extract(url, '[^/]*$') AS file_name,
       CASE WHEN lower(regexp_extract(url, '[^/]*$')) LIKE '%weekly%' THEN 'w'
            WHEN lower(regexp_extract(url, '[^/]*$')) LIKE '%deactivated%' THEN 'x' ELSE 'm' END AS period
FROM (SELECT DISTINCT url FROM feed_ledger)
"""

PENDING_FILES_SQL = """
WITH m AS (SELECT period, environment, coalesce(max(CASE WHEN imported THEN id END), 0) AS hw
           FROM feed_ledger GROUP BY 1, 2),
c AS (SELECT l.*, l.id > m.hw AS cand FROM feed_ledger l JOIN m USING (period, environment) WHERE NOT l.imported),
r AS (SELECT *, row_number() OVER (PARTITION BY period, environment, cand ORDER BY created_at DESC, id DESC) AS rn,
             count(*) OVER (PARTITION BY period, environment, cand) AS n FROM c)
SELECT id, url, period, environment,
       CASE WHEN cand AND rn <= 6 THEN least(n, 6) - rn + 1 END AS position, NOT (cand AND rn <= 6) AS passed_over
FROM r
"""

LATEST_PENDING_MONTHLY_SQL = """
WITH m AS (SELECT environment, coalesce(max(CASE WHEN imported THEN id END), 0) AS hw
           FROM feed_ledger WHERE period = 'm' GROUP BY 1),
c AS (SELECT l.* FROM feed_ledger l JOIN m USING (environment) WHERE l.period = 'm' AND NOT l.imported AND l.id > m.hw)
SELECT environment, arg_max(id, (created_at, id)) AS id, arg_max(url, (created_at, id)) AS url,
       arg_max(created_at, (created_at, id)) AS created_at
FROM c GROUP BY environment
"""
