"""Find text that is not valid UTF-8 in raw files of any size, with its line and byte positions.

Large files are cut into byte ranges, which tasks scan side by side. A line belongs to the range that it starts in. Each range
also counts its line ends; sums over the ranges before it turn line numbers within a range into line numbers of the file.
"""

from __future__ import annotations

import codecs
import io
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masterkit.session import checkpoint_root, ship_with_tasks
from masterkit.sources.readers import _open_path, list_files

ship_with_tasks(__name__)

RANGE_BYTES = 64 << 20
READ_BYTES = 4 << 20
FOUND = "path string, start long, line_ends long, line long, byte_positions array<long>, bad_bytes array<string>, text_latin1 string"


def undecodable(data: bytes) -> list[int]:
    """Where the bytes are that no UTF-8 text has there."""
    found = []

    def note(error: UnicodeDecodeError) -> tuple[str, int]:
        found.extend(range(error.start, error.end))
        return "", error.end

    codecs.register_error("note-position", note)
    data.decode("utf-8", "note-position")
    return found


def bad_lines(data: bytes) -> Iterator[tuple[int, list[int], list[str], str]]:
    """For each line of ``data`` with undecodable bytes: its place, their 1-based positions in it, the bytes, the line as Latin-1."""
    bad = np.array(undecodable(data), np.int64)
    if not len(bad):
        return
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
    lines = np.searchsorted(ends, bad)
    for line in np.unique(lines):
        start = ends[line - 1] + 1 if line else 0
        stop = ends[line] if line < len(ends) else len(data)
        own = bad[np.searchsorted(lines, line) : np.searchsorted(lines, line, side="right")]
        yield int(line), (own - start + 1).tolist(), [f"0x{data[at]:02x}" for at in own], data[start:stop].decode("latin-1").removesuffix("\r")


def scan_range(path: str, start: int, stop: int) -> Iterator[tuple]:
    """Rows of ``FOUND`` for the lines that start within a byte range: one for each bad line, then one with the count of line ends."""
    line_ends = 0
    with _open_path(path) as raw, io.BufferedReader(raw) as handle:
        if start:
            handle.seek(start - 1)
            handle.readline()
        at = handle.tell()
        while at < stop:
            data = handle.read(min(READ_BYTES, stop - at))
            if not data:
                break
            if not data.endswith(b"\n"):
                data += handle.readline()
            for line, *found in bad_lines(data):
                yield path, start, None, line_ends + line, *found
            line_ends += data.count(b"\n")
            at += len(data)
    yield path, start, line_ends, None, None, None, None


def audit_encoding(spark: SparkSession, path: str, glob: str = "*", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each line under ``path`` that is not valid UTF-8: ``file``, ``line_number`` (from 1), ``bad_bytes`` in hex, their
    1-based ``byte_positions`` in the line, the line as Latin-1 text, and ``file_bad_lines``, how many such lines its file has.

    Lines end with a line feed. Files that are empty or whole give no rows. Memory holds a few megabytes, or one line if longer.
    """
    checkpoint_root(spark)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = list_files(spark, path, glob).select("path", F.explode(starts).alias("start"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["path"], batch["start"], strict=True):
                rows = []
                for row in scan_range(name, int(start), int(start) + range_bytes):
                    rows.append(row)
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = [field.split(" ")[0] for field in FOUND.split(", ")]
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = ranges.repartition(tasks, "path", "start").mapInPandas(scan, FOUND).checkpoint()
    # A file has one row here for each range, so the running sum stays small.
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = found.where("line_ends IS NOT NULL").select("path", "start", F.coalesce(F.sum("line_ends").over(earlier), F.lit(0)).alias("before"))
    bad = found.where("line IS NOT NULL")
    counts = bad.groupBy("path").agg(F.count(F.lit(1)).alias("file_bad_lines"))
    return bad.drop("line_ends").join(before, ["path", "start"]).join(counts, "path").select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("before") + F.col("line") + 1).alias("line_number"), "bad_bytes", "byte_positions", "text_latin1", "file_bad_lines")
