"""Apply provider feed files to the registry as they land, as a restartable stream.

The stream's state is the registry table itself, with the last rows of each provider, not a state store: each micro-batch
reads the registry version written before it, applies the batch's files in ledger order, and writes a new version of the
buckets it changes, named after its epoch. Then it marks those files imported in the ledger. Files that land late take
their place in ledger order (``providers.load_into``). A batch that is replayed after a failure finds its epoch's version
already written and leaves it, so no file is applied twice; the checkpoint makes a restart resume with the files
not yet processed. Every file is read to its end before any of it is applied; one that fails is quarantined with its
reason and stays unimported.
"""

from __future__ import annotations

import pandas as pd
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.plans.feeds import mark_imported
from masterkit.plans.providers import clean_providers, load_into, reject_bad_rows, standing_registry, with_feed_order
from masterkit.session import ship_with_tasks
from masterkit.sources.readers import _open_path
from masterkit.sources.store import TableStore

ship_with_tasks(__name__)

REGISTRY, LEDGER, REJECTS, BAD_FILES = "provider_registry", "feed_ledger", "provider_quarantine", "quarantined_files"
INITIAL_VERSION = "000000000000"


def epoch_version(epoch_id: int) -> str:
    return f"{epoch_id + 1:012d}"


def seed_store(store: TableStore, registry: DataFrame, ledger: DataFrame) -> None:
    """Write the starting registry and ledger once; later runs keep what the stream has written."""
    if not store.exists(REGISTRY):
        standing_registry(store).write(registry, version=INITIAL_VERSION)
    if not store.exists(LEDGER):
        store.write(ledger, LEDGER, INITIAL_VERSION)


def check_files(paths: DataFrame, feed_schema: T.StructType) -> DataFrame:
    """``path`` and ``error`` of Parquet files, each read in full; ``error`` is NULL for one that is whole and has all columns."""
    wanted = set(feed_schema.names)

    def read(batches):
        for batch in batches:
            errors = []
            for path in batch["path"]:
                try:
                    with _open_path(path) as handle:
                        file = parquet.ParquetFile(handle)
                        lacking = wanted - set(file.schema_arrow.names)
                        for group in range(file.num_row_groups):
                            file.read_row_group(group)
                    errors.append(f"columns missing: {', '.join(sorted(lacking))}" if lacking else None)
                except Exception as exc:
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": batch["path"], "error": pd.Series(errors, dtype=object)})

    return paths.select("path").mapInPandas(read, "path string, error string")


def batch_applier(store: TableStore, as_of: str, feed_schema: T.StructType, environment: str = "prod"):
    """The micro-batch function: apply one batch of landed files on top of the version before its epoch, once."""

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_version(epoch_id)
        if store.has_version(REGISTRY, version) and store.has_version(LEDGER, version):
            return
        ledger = store.read(LEDGER, before=version)
        checked = check_files(batch, feed_schema).collect()  # one row for each file of the batch
        bad = [(r["path"], r["error"]) for r in checked if r["error"] is not None]
        store.write(batch.sparkSession.createDataFrame(bad, "source_file string, error string"), f"{BAD_FILES}_{version}")
        good = [r["path"] for r in checked if r["error"] is None]
        rows = batch.sparkSession.read.schema(feed_schema).parquet(*good) if good else batch.sparkSession.createDataFrame([], feed_schema)
        store.write(reject_bad_rows(rows), f"{REJECTS}_{version}")
        load_into(store, with_feed_order(clean_providers(rows), ledger, environment), as_of, version)
        applied = rows.select(F.col("source_url").alias("url")).distinct()
        store.write(mark_imported(ledger, applied, as_of, environment), LEDGER, version)

    return apply_batch


def ingest_feed(spark: SparkSession, landing: str, store: TableStore, feed_schema: T.StructType, checkpoint: str,
                as_of: str, environment: str = "prod", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has landed under ``landing`` (Parquet) and return the registry afterwards.

    Runs with ``trigger(availableNow=True)``: all files present are processed, then the query stops. Call it again
    after more files land (or after a crash); the checkpoint at ``checkpoint`` resumes where it left off.
    """
    files = "path string, modificationTime timestamp, length long, content binary"  # the contents are never read here
    reader = spark.readStream.format("binaryFile").schema(files).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing).select("path")
    query = (stream.writeStream.foreachBatch(batch_applier(store, as_of, feed_schema, environment)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read(REGISTRY)
