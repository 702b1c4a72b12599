"""Write token sequences to binary shards in a random training order that a key fixes.

Documents are cut into pieces of at most one sequence. Each piece has a number that comes from the document's own id and text, and
a keyed Feistel cipher, walked until it lands inside the range of tickets, turns it into a ticket. Ranges of tickets make up
the shards, and a shard holds its pieces by ticket: those as long as a sequence alone, shorter ones on end. The order is thus
random over all documents without sampling, a count or a sort of the whole, and the same however the documents are split
over files and tasks. Every sequence takes the same number of bytes, so slot ``s`` of the training run is found by arithmetic,
and a reader can go on from any slot.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterkit.llm.storage import stored
from masterkit.llm.textbytes import mix
from masterkit.llm.tokens import ColumnTokenizer, vocabulary

DOCUMENT_END = 50256
TICKETS = 10**15
HALF_BITS = 25
INDEX_ROWS = 10_000


def feistel(numbers: np.ndarray, key: int, rounds: int = 4, limit: int = TICKETS, half_bits: int = HALF_BITS) -> np.ndarray:
    """A keyed permutation of the numbers below ``limit``, which is at most ``4 ** half_bits``."""
    out, half = numbers.astype(np.uint64), np.uint64(half_bits)
    mask = np.uint64((1 << half_bits) - 1)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 1_000_003 + turn) % 2**64)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= limit]
    return out.astype(np.int64)


def document_pieces(docs: DataFrame, key: int, sequence_tokens: int, tokenizer_dir: str | None = None) -> DataFrame:
    """``ticket``, ``doc_id`` and ``ids`` (little-endian, 16 bits each) of every piece; a document's last one has its end mark."""
    path = vocabulary(tokenizer_dir)

    def run(batches):
        tokenizer = ColumnTokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                ids, ends = tokenizer.encode_column(part.column("text"))
                ids = np.insert(ids, ends[1:], DOCUMENT_END).astype("<u2")
                firsts = ends + np.arange(len(ends))
                counts = -(-np.diff(firsts) // sequence_tokens)
                owner = np.repeat(np.arange(len(counts)), counts)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                number = part.column("number").to_numpy().view(np.uint64)
                # Repeated rows have one number; their turn in the batch spreads them over the shards.
                turn = pd.Series(number).groupby(number).cumcount().to_numpy()
                numbers = mix(number[owner] + mix((turn[owner] * 2**32 + nth).astype(np.uint64))) % np.uint64(TICKETS)
                bounds = 2 * np.append(firsts[owner] + nth * sequence_tokens, len(ids))
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(feistel(numbers, key)), part.column("doc_id").take(pa.array(owner)), binary.cast(pa.binary())], ["ticket", "doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("number"))
    return texts.mapInArrow(run, "ticket long, doc_id long, ids binary")


def joined_pieces(pieces: Iterable[tuple[int, bytes]], width: int) -> Iterator[tuple[bytes, list[int]]]:
    """Sequences of ``width`` bytes, the last one maybe shorter, with the ids of their documents."""
    rest, members = b"", []
    for doc_id, ids in pieces:
        if len(ids) == width:
            yield ids, [doc_id]
            continue
        rest += ids
        members.append(doc_id)
        if len(rest) >= width:
            yield rest[:width], members
            rest = rest[width:]
            members = [doc_id] if rest else []
    if rest:
        yield rest, members


def write_shards(docs: DataFrame, folder: str, key: int = 0, sequence_tokens: int = 2048, shards: int | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all of ``docs`` to ``folder`` as ``shard-NNNNNN.bin`` and return the index, a row for each sequence: its global
    ``slot``, its ``shard`` and ``row`` there, ``n_tokens`` without padding, ``doc_ids``, and ``ids_crc32`` of its bytes.

    The same documents, ``key``, ``sequence_tokens`` and ``shards`` (default: the session's shuffle partitions) give the same
    files. Only the places of repeated rows depend on how the input is split.
    ``folder`` must be reachable from every executor. NULL and empty texts are their end mark alone, repeated rows are
    written for each row, a NULL ``doc_id`` stays NULL, an empty table writes no shard.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Tickets are spread evenly, so equal ranges of them are shards of about equal size.
    placed = document_pieces(docs, key, sequence_tokens, tokenizer_dir).withColumn("shard", F.floor(F.col("ticket") / (TICKETS / shards)).cast("int"))
    ordered = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "ticket", "doc_id", "ids")
    width, schema = 2 * sequence_tokens, pa.schema([("shard", pa.int32()), ("row", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ids_crc32", pa.int64())])

    def write(batches):
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(path, recursive=True)
        fill = np.full(sequence_tokens, DOCUMENT_END, "<u2").tobytes()
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "ids")), strict=True))
        index = []

        def listed():
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index, strict=True), schema, strict=True)], schema=schema)

        for shard, own in groupby(rows, key=itemgetter(0)):
            partial = f"{path}/shard-{shard:06d}.{uuid.uuid4().hex}.part"
            with store.open_output_stream(partial) as out:
                for row, (ids, members) in enumerate(joined_pieces(((doc_id, ids) for _, doc_id, ids in own), width)):
                    full = ids + fill[len(ids):]
                    out.write(full)
                    index.append((shard, row, len(ids) // 2, members, zlib.crc32(full)))
                    if len(index) == INDEX_ROWS:
                        yield listed()
                        index = []
            store.move(partial, f"{path}/shard-{shard:06d}.bin")  # complete or not there, also if a task runs twice
        if index:
            yield listed()

    written = ordered.select("shard", "doc_id", "ids").mapInArrow(write, "shard int, row long, n_tokens long, doc_ids array<long>, ids_crc32 long")
    index = stored(written, "shard-index")
    sizes = index.groupBy("shard").count()  # one row for each shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return index.join(F.broadcast(firsts), "shard").select((F.col("first") + F.col("row")).alias("slot"), "shard", "row", "n_tokens", "doc_ids", "ids_crc32")
