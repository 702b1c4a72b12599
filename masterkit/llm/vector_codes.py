"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

All arithmetic is on integers, so codebooks and codes are the same on every machine and for any partitioning. Distances need dot
products, which floating-point matrix products give fast; integers are broken into limbs so small that every sum in such a
product stays below 2^53, where it is exact, and the products of the limbs are put together as 64-bit integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterkit.llm.storage import broadcast_if_small, stored

EXACT_BITS = 53
ROWS_AT_ONCE = 8192
LARGEST = 1 << 26  # components beyond this could overflow a sum of squares over thousands of dimensions


def finite(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has neither NULLs nor infinite or undefined components."""
    return vectors.where(F.col(column).isNotNull() & F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """One row of integers ``floor(scale * component)`` for each vector."""
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    if not len(values):
        return np.zeros((len(column), 0), np.int64)
    if np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components times {scale} must not exceed {LARGEST}")
    return values.astype(np.int64).reshape(len(column), -1)


def exact_dots(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Dot products of integer ``rows`` with integer ``entries``, as 64-bit integers."""
    most = int(np.abs(entries).sum(axis=1).max())  # a limb times an entry is at most this times the limb
    bits = EXACT_BITS - most.bit_length()
    right, total, shift = entries.T.astype(np.float64), np.zeros((len(rows), len(entries)), np.int64), 0
    while rows.any():
        limb = rows & ((1 << bits) - 1) if (np.abs(rows) >> bits).any() else rows
        total += (limb.astype(np.float64) @ right).astype(np.int64) << shift
        rows, shift = (rows - limb) >> bits, shift + bits
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of its nearest ``entries``, and the squared distance to it."""
    distances = (entries * entries).sum(axis=1) - 2 * exact_dots(rows, entries)
    codes = distances.argmin(axis=1)
    return codes, distances[np.arange(len(rows)), codes] + (rows * rows).sum(axis=1)


def first_codebooks(vectors: DataFrame, id_column: str, column: str, parts: int, entries: int, scale: int) -> np.ndarray:
    """Codebooks (part, entry, position) from the vectors with the least ids, one vector of each id."""
    ids = [row[0] for row in vectors.select(id_column).distinct().orderBy(F.col(id_column).asc_nulls_last()).limit(entries).collect()]
    if not ids:
        return np.zeros((parts, 0, 0), np.int64)
    wanted = F.coalesce(F.col(id_column).isin([i for i in ids if i is not None]), F.lit(None in ids))
    least = vectors.where(wanted).groupBy(id_column).agg(F.min(column).alias("vector")).orderBy(F.col(id_column).asc_nulls_last())
    whole = whole_numbers(pa.array([row["vector"] for row in least.collect()], pa.list_(pa.float64())), scale)
    if whole.shape[1] % parts:
        raise ValueError(f"vectors of {whole.shape[1]} components cannot be cut into {parts} equal parts")
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def next_codebooks(vectors: DataFrame, column: str, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; entries that none is nearest to stay.

    Each task sends one sum for each entry, whatever the number of its vectors.
    """
    parts, entries, width = codebooks.shape

    def run(batches):
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = whole_numbers(batch.column(0).slice(first, ROWS_AT_ONCE), scale).reshape(-1, parts, width)
                for part in range(parts):
                    codes, _ = nearest(rows[:, part], codebooks[part])
                    np.add.at(sums[part], codes, rows[:, part])
                    counts[part] += np.bincount(codes, minlength=entries)
        used = np.flatnonzero(counts.ravel())
        totals = np.column_stack([counts.reshape(-1, 1), sums.reshape(-1, width)])[used]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * (width + 1)), pa.array(totals.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), lists], ["entry", "totals"])

    sums = vectors.select(column).mapInArrow(run, "entry long, totals array<long>")
    total = sums.groupBy("entry").agg(F.array(*[F.sum(F.col("totals")[i]) for i in range(width + 1)]).alias("totals"))
    after = codebooks.copy().reshape(-1, width)
    for row in total.collect():  # one row for each codebook entry
        after[row["entry"]] = np.array(row["totals"][1:], np.int64) // row["totals"][0]
    return after.reshape(codebooks.shape)


def train_codebooks(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Codebooks (part, entry, position) of integers for the vectors that ``finite`` keeps, after ``rounds`` of k-means over all.

    They start as the vectors with the least ids, so fewer ids than ``entries`` give fewer entries. Of several vectors with one id
    the least counts; a NULL id comes last. Without vectors the codebooks are empty.
    """
    kept = finite(vectors, column)
    codebooks = first_codebooks(kept, id_column, column, parts, entries, scale)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = next_codebooks(kept, column, codebooks, scale)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, column: str = "embedding", scale: int = 4096) -> DataFrame:
    """Each row of ``vectors`` that ``finite`` keeps, whole in the column ``row``, with its ``codes`` (one byte for each part) and
    ``error``, the squared distance between the vector and the entries that stand for it, in scaled integers.

    Of equally near entries the first is taken. Repeated rows get equal codes; an empty table gives no rows.
    """
    parts, _, width = codebooks.shape
    kept = finite(vectors, column)
    rows = kept.select(F.struct(*[kept[c] for c in vectors.columns]).alias("row"), kept[column].alias("vector"))

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                whole = whole_numbers(some.column(1), scale).reshape(len(some), parts, width)
                codes, errors = zip(*[nearest(whole[:, part], codebooks[part]) for part in range(parts)], strict=True)
                joined = np.column_stack(codes).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array([code.tobytes() for code in joined], pa.binary()), pa.array(np.sum(errors, axis=0))], ["row", "codes", "error"])

    return rows.mapInArrow(run, rows.select("row").schema.add("codes", "binary").add("error", "long"))


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``coded`` (as from ``encode_vectors``) with ``group_error``, the error of all its rows that have the same ``group``; NULLs are one group."""
    coded = stored(coded, "coded-vectors")
    sums = coded.groupBy(F.col(f"row.{group}").alias("group")).agg(F.sum("error").alias("group_error"))
    sums = broadcast_if_small(stored(sums, "group-errors"))
    return coded.join(sums, F.col(f"row.{group}").eqNullSafe(F.col("group"))).drop("group")
