"""A folder of Parquet tables: the tiers a job reads and writes (raw, stage, master, history, ledger).

Writes go to a new version folder and a table is read back from its newest committed version, so a table is never
overwritten while it is being read and a retried write cannot leave a half-written current version. A version
counts as committed once its one-row marker is in the table's ``committed`` dataset, written after the data.

A master may be kept in buckets of its keys (``KeyedTable``). A version then holds only the buckets that its run has
rewritten; the others are read from the versions that wrote them last.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.operators.keys import KeyPart

# For a version in buckets also: of how many, which ones it rewrote, which of them have rows, and the table's schema.
MARKER = "version string, buckets int, rewritten array<int>, filled array<int>, schema string"
BUCKET = "key_bucket"


class TableStore:
    """Parquet tables under ``root``; ``root`` should be shared storage on a cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, dict[str, Row]] = {}

    def marks(self, name: str) -> dict[str, Row]:
        """Committed versions and their markers: read once per table, then kept up to date by this store's commits
        (one store is one writer)."""
        if name not in self._known:
            try:
                marks = self.spark.read.schema(MARKER).parquet(f"{self.root}/{name}/committed").distinct().collect()
                self._known[name] = {r["version"]: r for r in marks}
            except AnalysisException:
                self._known[name] = {}
        return self._known[name]

    def _versions(self, name: str) -> list[str]:
        return sorted(self.marks(name))

    def newest(self, name: str) -> str:
        """The newest committed version, or ``start`` for a table that has none yet."""
        return max(self._versions(name), default="start")

    def new_version(self, name: str) -> str:
        """A name that sorts after those of all committed versions of a table written this way."""
        return f"{len(self._versions(name)):06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, name: str, version: str, *buckets) -> None:
        """Mark ``version`` as whole; ``buckets`` are the other values of its marker, if it is kept in buckets."""
        mark = Row("version", "buckets", "rewritten", "filled", "schema")(version, *(buckets or [None] * 4))
        self.spark.createDataFrame([mark], MARKER).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}/committed")
        self.marks(name)[version] = mark

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def has_version(self, name: str, version: str) -> bool:
        return version in self._versions(name)

    def before(self, name: str, version: str | None) -> bool:
        """Whether ``name`` has a version older than ``version`` (None: any)."""
        return any(version is None or v < version for v in self._versions(name))

    def path(self, name: str, before: str | None = None) -> str:
        """Folder of the newest committed version (or the newest one older than ``before``)."""
        versions = self._versions(name)
        if before is not None:
            versions = [v for v in versions if v < before]
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        return f"{self.root}/{name}/v={versions[-1]}"

    def read(self, name: str, before: str | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The newest version (or the newest one older than ``before``); of a table in buckets only ``buckets``, if given."""
        parts = [v for v in self._versions(name) if v.startswith("part-")]
        if parts:
            return self.spark.read.parquet(*[f"{self.root}/{name}/v={v}" for v in parts])
        path = self.path(name, before)
        newest = self.marks(name)[path.rsplit("/v=", 1)[1]]
        if newest["buckets"] is None:
            return self.spark.read.parquet(path)
        schema = T.StructType.fromJson(json.loads(newest["schema"]))
        folders = [folder for bucket, folder in self.bucket_folders(name, before).items() if buckets is None or bucket in set(buckets)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def bucket_folders(self, name: str, before: str | None = None) -> dict[int, str]:
        """Where the rows of each bucket are that has any."""
        folders = {}
        for version in self._versions(name):
            mark = self.marks(name)[version]
            if mark["buckets"] is not None and (before is None or version < before):
                folders = {b: folder for b, folder in folders.items() if b not in set(mark["rewritten"])}
                folders |= {b: f"{self.root}/{name}/v={version}/{BUCKET}={b}" for b in mark["filled"]}
        return folders

    def write(self, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
        """Write ``df`` as the newest version of ``name`` and return a scan of what was written."""
        tag = version or self.new_version(name)
        target = f"{self.root}/{name}/v={tag}"
        df.write.mode("overwrite").parquet(target)
        self.commit(name, tag)
        return self.spark.read.parquet(target)

    def append(self, df: DataFrame, name: str, run: str | None = None) -> DataFrame:
        """Add ``df`` as the part of one ``run`` to an append-only table (history); returns the whole table.

        A run that already has its part adds nothing, so a job that is tried again doesn't double its rows.
        """
        part = f"part-{re.sub('[^0-9A-Za-z]+', '-', run or uuid.uuid4().hex)}."
        if not any(v.startswith(part) for v in self._versions(name)):
            tag = part + uuid.uuid4().hex[:8]
            df.write.parquet(f"{self.root}/{name}/v={tag}")
            self.commit(name, tag)
        return self.read(name)

    def read_or(self, name: str, start: DataFrame) -> DataFrame:
        """The table as earlier runs left it, or ``start`` before the first run."""
        return self.read(name) if self.exists(name) else start


@dataclass(frozen=True)
class KeyedTable:
    """A table of ``store`` in buckets: rows with equal ``keys`` are in one bucket, whatever their case or accents if a key
    compares without them.

    The number of buckets is that of the first write (default: the session's shuffle partitions). A run that changes k keys rewrites at most k buckets, so a table should
    have more buckets than a usual run changes keys, as long as the files don't become too small. Folders that later versions
    replace stay, for readers that still use them.
    """

    store: TableStore
    name: str
    keys: tuple[KeyPart, ...]
    buckets: int | None = None

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def read(self, buckets: list[int] | None = None, before: str | None = None) -> DataFrame:
        return self.store.read(self.name, before, buckets)

    def _count(self) -> int:
        written = [m["buckets"] for m in self.store.marks(self.name).values() if m["buckets"] is not None]
        return written[0] if written else self.buckets or int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket: the number of the partition that Spark's own hash, which knows collations, gives their keys."""
        keys = [F.collate(F.col(k.column).cast("string"), k.collation) if k.collation else F.col(k.column) for k in self.keys]
        return rows.repartition(self._count(), *keys).withColumn(BUCKET, F.spark_partition_id())

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets of the keys in ``rows``; key columns need the table's types."""
        return [r[0] for r in self._dealt(rows.select(*[k.column for k in self.keys])).select(BUCKET).distinct().collect()]

    def write(self, rows: DataFrame, rewritten: list[int] | None = None, version: str | None = None) -> DataFrame:
        """Replace the buckets ``rewritten`` (default: all) by ``rows``, which have no keys of other ones; returns the whole table."""
        version = version or self.store.new_version(self.name)
        dealt, target = self._dealt(rows), f"{self.store.root}/{self.name}/v={version}"
        dealt.write.mode("overwrite").partitionBy(BUCKET).parquet(target)
        written = self.store.spark.read.schema(dealt.schema).parquet(target)
        filled = [r[0] for r in written.select(BUCKET).distinct().collect()]
        count = self._count()
        self.store.commit(self.name, version, count, list(range(count)) if rewritten is None else rewritten, filled, rows.schema.json())
        return self.read()
