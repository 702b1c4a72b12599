"""Pack documents into training sequences of a fixed length by first-fit decreasing.

Documents are dealt at random into groups of bounded size, and each group is packed by itself, so nothing global is
needed. A document longer than a sequence fills whole sequences; its rest is an item. A group opens as many bins as its
items need by their sum, and a tournament tree of free space finds the first bin that can take an item. Only an item
that fits nowhere is cut, so less than one sequence of padding remains in each group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterkit.llm.tokens import ColumnTokenizer, copied, vocabulary

DOCUMENT_END = 1
DOCS_AT_ONCE = 4000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class FreeSpace:
    """Tournament tree over bins: each node holds the greatest free space below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        level = [capacity] * bins + [0] * (self.leaves - bins)
        levels = [level]
        while len(level) > 1:
            level = [max(level[i], level[i + 1]) for i in range(0, len(level), 2)]
            levels.append(level)
        self.tree = [0, *(x for level in reversed(levels) for x in level)]

    @property
    def most(self) -> int:
        return self.tree[1]

    def put(self, size: int) -> tuple[int, int]:
        """Put an item of at most ``most`` into the first bin with room; returns the bin and its free space before."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            node += tree[node] < size
        free, place = tree[node], node - self.leaves
        tree[node] = free - size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return place, free


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Place documents of these lengths; rows of (document, start in it, length, sequence, offset in the sequence)."""
    placed, sequence = [], 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            placed.append((doc, start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    bins = FreeSpace(int(-(-rest.sum() // capacity)), capacity)
    for doc in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)]:
        start, left = int(lengths[doc] - rest[doc]), int(rest[doc])
        while left:
            size = min(left, bins.most)
            place, free = bins.put(size)
            placed.append((doc, start, size, sequence + place, capacity - free))
            start, left = start + size, left - size
    return np.array(placed, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, sequence_tokens: int = 2048, group_tokens: int = 4_000_000, seed: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it starts and how long it is, its ids (little-endian, 32 bits each), its
    sequence and its offset there. Pieces of a sequence lie side by side from offset 0.

    Every row of ``docs`` (``doc_id``, ``text``) is packed: a NULL or empty text is its end mark alone, repeated rows are
    packed once for each row, a NULL ``doc_id`` stays NULL. An empty table gives no rows. Other columns are ignored.
    """
    path = vocabulary(tokenizer_dir)

    def run(batches):
        tokenizer, first = ColumnTokenizer(path), TaskContext.get().partitionId() << 33

        def packed(group):
            nonlocal first
            doc_ids = pa.concat_arrays([g[0] for g in group])
            ids = np.concatenate([g[1] for g in group]).astype("<u4")
            lengths = np.concatenate([g[2] for g in group])
            offsets = np.cumsum(lengths) - lengths
            doc, start, length, sequence, offset = pack(lengths, sequence_tokens).T
            data = copied(ids, offsets[doc] + start, length)
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            for at in range(0, len(doc), 20_000):
                part = slice(at, at + 20_000)
                stops = ends[at : at + len(doc[part]) + 1]
                binary = pa.Array.from_buffers(pa.binary(), len(stops) - 1, [None, pa.py_buffer((stops - stops[0]).astype(np.int32).tobytes()), pa.py_buffer(data[stops[0] // 4 : stops[-1] // 4].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc[part])), pa.array(start[part]), pa.array(length[part]), binary, pa.array(lengths[doc[part]]), pa.array(first + sequence[part]), pa.array(offset[part])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += int(sequence.max()) + 1

        group, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                doc_ids, texts = (c.slice(at, DOCS_AT_ONCE) for c in batch.columns[:2])
                ids, offsets = tokenizer.encode_column(texts)
                ids = np.insert(ids, offsets[1:], DOCUMENT_END)
                group.append((doc_ids, ids, np.diff(offsets) + 1))
                size += len(ids)
                if size >= group_tokens:
                    yield from packed(group)
                    group, size = [], 0
        if group:
            yield from packed(group)

    # The order within a task is fixed too, so that a task that runs again after a loss packs the same way.
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("deal")).repartition("deal").sortWithinPartitions("deal", "doc_id")
    return dealt.select("doc_id", "text").mapInArrow(run, PIECES)
