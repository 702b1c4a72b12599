"""SimHash fingerprints of texts, and classes of documents whose fingerprints differ in few bits.

Two fingerprints of 64 bits that differ in 3 bits or fewer have at least 5 of their 8 bytes in common. An inverted index from
bytes at their positions to fingerprints therefore brings every such pair together. There, shared bytes are counted, pairs with
5 or more are kept, and their bits are compared.

A list of the index has the fingerprints that agree in three bytes: of any five bytes, three lie in the same half. Lists that
grow too long are replaced by those of all five bytes, and these by lists of five bytes and half of the other 24 bits, which have
4096 different fingerprints at most. So no list is unbounded and no pair is lost, however similar the documents are.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterkit.llm.similar_texts import components
from masterkit.llm.storage import broadcast_if_small, stored

SPACE = re.compile(rb"[\x20\x09-\x0D]+")
SEED = 42
HASHED_AT_ONCE = 1 << 16
DIFFERENT_BITS = 3
SHARED_BYTES = 8 - DIFFERENT_BITS
LONGEST_LIST = 1024


def fingerprint(text: bytes, width: int = 3) -> int:
    """The bits set in more than half of the hashes of the runs of ``width`` words (of all words, if fewer), as a signed number."""
    words = SPACE.sub(b" ", text.lower()).strip()
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(words))
    runs = max(1, len(starts) - width + 1)
    ends = ends[-runs:]
    counts = np.zeros(64, np.int64)
    for first in range(0, runs, HASHED_AT_ONCE):
        some = slice(first, min(first + HASHED_AT_ONCE, runs))
        hashes = b"".join([xxhash.xxh64_digest(words[a:b], SEED) for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > runs).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row of ``docs``; 0 for a text without words (NULL, empty)."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(text.as_py() or b"", width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def mask(places: tuple[int, ...], bits: int) -> int:
    """The bits at ``places``, each of ``bits`` bits, as a signed number."""
    value = sum(((1 << bits) - 1) << (bits * place) for place in places)
    return value - (1 << 64) if value >> 63 else value


def index_masks() -> tuple[list[int], list[list[tuple[int, int]]]]:
    """The masks of three bytes, and for each finer level the pairs of a mask and one that replaces it."""
    triples = [three for half in (range(4), range(4, 8)) for three in combinations(half, 3)]
    fives = list(combinations(range(8), SHARED_BYTES))
    by_five = [(mask(three, 8), mask(five, 8)) for three in triples for five in fives if set(three) <= set(five)]
    by_half_bytes = []
    for five in fives:
        fixed = tuple(2 * place + half for place in five for half in range(2))
        rest = [place for place in range(16) if place not in fixed]
        by_half_bytes += [(mask(five, 8), mask(fixed + three, 4)) for three in combinations(rest, 3)]
    return [mask(three, 8) for three in triples], [by_five, by_half_bytes]


def index_lists(spark: SparkSession, fingerprints: DataFrame, longest: int) -> DataFrame:
    """The lists of the index with two or more of the distinct ``fingerprints``, as ``members``."""
    triples, finer_levels = index_masks()
    entries = fingerprints.select(F.explode(F.array(*map(F.lit, triples))).alias("mask"), "fingerprint")
    lists = []
    for finer in [*finer_levels, None]:
        entries = entries.withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = stored(entries.groupBy("mask", "bytes").count().where("count > 1"), "index-lists")
        short = sizes if finer is None else sizes.where(F.col("count") <= longest)
        lists.append(entries.join(broadcast_if_small(short), ["mask", "bytes"]).groupBy("mask", "bytes").agg(F.collect_list("fingerprint").alias("members")).select("members"))
        long = sizes.where(F.col("count") > longest)
        if finer is None or long.isEmpty():
            break
        replaced = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        entries = stored(entries.join(broadcast_if_small(long), ["mask", "bytes"]).join(replaced, "mask").select(F.col("finer").alias("mask"), "fingerprint").distinct(), "finer-entries")
    both = lists[0]
    for more in lists[1:]:
        both = both.union(more)
    return both


def linked(members: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of places that join all ``members`` which differ in few bits, directly or through others.

    Each one is compared with all that are not joined to it yet: the bytes they share are counted, then those with enough checked.
    """
    positions, links = members.view(np.uint8).reshape(-1, 8), []
    rest = np.arange(len(members))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            shared = (positions[rest] == positions[at]).sum(axis=1)
            near = shared >= SHARED_BYTES
            near[near] = np.bitwise_count(members[rest[near]] ^ members[at]) <= DIFFERENT_BITS
            found, rest = rest[near], rest[~near]
            links += [(at, other) for other in found]
            queue += found.tolist()
    return links


def fingerprint_links(spark: SparkSession, fingerprints: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """Pairs ``a``, ``b`` that join all distinct ``fingerprints`` which differ in 3 bits or fewer, directly or through others."""

    def run(batches):
        for batch in batches:
            pairs = []
            for members in batch.column(0):
                values = members.values.to_numpy().view(np.uint64)
                pairs += [(values[a], values[b]) for a, b in linked(values)]
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return index_lists(spark, fingerprints, longest).mapInArrow(run, "a long, b long").distinct()


def fingerprint_classes(docs: DataFrame, width: int = 3, longest: int = LONGEST_LIST) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in 3 bits or fewer are in one component, also through others; its id is its least
    ``doc_id``. Texts without words (NULL, empty) have fingerprint 0 and are linked like any other. Repeated rows have the same
    fingerprint. A NULL ``doc_id`` has the component of its text, or NULL if that has no other row. An empty table gives no rows.
    """
    spark = docs.sparkSession
    signed = stored(with_fingerprints(docs, width), "fingerprints")
    least = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "distinct-fingerprints")
    classes = components(fingerprint_links(spark, least.select("fingerprint"), longest))
    placed = least.join(broadcast_if_small(classes), least["fingerprint"] == classes["key"], "left")
    # Only fingerprints with another document are looked up, so the others need no place in a broadcast.
    placed = stored(placed.where("class_key IS NOT NULL OR n > 1").select("fingerprint", "doc_id", F.coalesce("class_key", "fingerprint").alias("class_key")), "linked-fingerprints")
    ids = stored(placed.groupBy("class_key").agg(F.min("doc_id").alias("component_id")), "component-ids")
    known = stored(placed.join(broadcast_if_small(ids), "class_key").select("fingerprint", "component_id"), "fingerprint-components")
    return signed.join(broadcast_if_small(known), "fingerprint", "left").select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
