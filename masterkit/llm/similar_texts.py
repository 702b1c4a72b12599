"""Classes of similar texts: MinHash signatures from hashed darts, banded joins, exact checks, components.

A text is the set of its runs of five words in lower case, however often each occurs. Darts fall on each run at hashed
times, the same for every text that has that run, and each dart belongs to one coordinate of the signature. The earliest
dart of a coordinate is its value, so two texts agree there with the probability of their Jaccard similarity, which the exact
check measures too. Only darts up to a time that suits the size of the set are thrown.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterkit.llm.storage import broadcast_if_small, stored
from masterkit.llm.textbytes import SpanHasher, Texts, lower_ascii, mix, pieces, shingle_hashes, word_spans

GROUP_TEXTS = 512
HEAVY_KEYS = 1000
SIGNED_BYTES = 1 << 19  # short texts take many darts for their size


def tune_bands(similarity: float, recall: float, most: int = 80) -> tuple[int, int]:
    """Number of bands and rows of each: the most selective ones that keep ``recall`` at ``similarity`` within ``most`` values."""
    fits = []
    for rows in range(1, most):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most:
            fits.append((bands, rows))
    return fits[-1]


def word_runs(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text, by text: hash and text."""
    starts, ends = word_spans(texts)
    runs, owner = shingle_hashes(SpanHasher(lower_ascii(texts.data))(starts, ends), texts.owner(starts), width)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])])) if len(runs) else np.zeros(0, np.int64)
    return runs[new], owner[new]


def dart_signatures(elements: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures of ``n`` sets (0 throughout for an empty one)."""
    elements = mix(elements)
    total = np.bincount(owner, minlength=n)
    signature = np.zeros(n * size, np.uint64)
    until = size * (math.log(size) + 2) / np.maximum(total, 1)
    open_sets = total > 0
    while open_sets.any():
        at = np.flatnonzero(open_sets[owner])
        time, turn, thrown = np.zeros(len(at)), 0, []
        while len(at):
            turn += 1
            dart = mix(elements[at] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            hits = time < until[owner[at]]
            at, time = at[hits], time[hits]
            value = mix(dart[hits])
            thrown.append((time, owner[at] * size + (value % np.uint64(size)).astype(np.int64), value | np.uint64(1)))
        time, slot, value = (np.concatenate(x) for x in zip(*thrown, strict=True))
        late_first = np.argsort(-time)
        signature[slot[late_first]] = value[late_first]
        open_sets &= (signature.reshape(n, size) == 0).any(axis=1)
        until[open_sets] *= 2
    return signature.reshape(n, size)


def band_keys(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``key`` and its ``bands``, once for each distinct key, of ``texts`` (``key``, ``text``) that have a word."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch.column(1), SIGNED_BYTES):
                elements, owner = word_runs(part, width)
                signature = dart_signatures(elements, owner, len(part), bands * rows).reshape(len(part), bands, rows)
                band = np.tile(np.arange(bands, dtype=np.uint64), (len(part), 1))
                for row in range(rows):
                    band = mix(band * np.uint64(31) + signature[:, :, row])
                worded = np.flatnonzero(np.bincount(owner, minlength=len(part)))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(worded) + 1, dtype=np.int32) * bands), pa.array(band[worded].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(worded + part.first)), lists], ["key", "bands"])

    return texts.select("key", "text").mapInArrow(run, "key binary, bands array<long>").dropDuplicates(["key"])


def run_sets(texts: DataFrame, width: int) -> DataFrame:
    """``key`` and ``runs``, its distinct word runs as 32-bit hashes."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch.column(1)):
                elements, owner = word_runs(part, width)
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                hashes = elements.astype(np.uint32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], ["key", "runs"])

    return texts.select("key", "text").mapInArrow(run, "key binary, runs binary")


def links_within(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that join all sets of Jaccard similarity ``similarity`` or more, directly or through others; no more than needed.

    Each set is compared with all that are not yet joined to its component, so no link between two components is missed.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    rest, inside = codes, np.zeros(codes.max() + 1, bool)
    free, links = np.ones(len(sets), bool), []
    for seed in range(len(sets)):
        queue = [seed] if free[seed] else []
        free[seed] = False
        while queue and free.any():
            at = queue.pop()
            own = codes[bounds[at] : bounds[at + 1]]
            inside[own] = True
            common = np.bincount(owner[inside[rest]], minlength=len(sets))
            inside[own] = False
            found = np.flatnonzero(free & (common >= similarity * (sizes + sizes[at] - common) - 1e-9))
            if len(found):
                links += [(at, int(x)) for x in found]
                queue += found.tolist()
                free[found] = False
                left = free[owner]
                owner, rest = owner[left], rest[left]
    return links


def links_in_groups(groups: DataFrame, texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """Pairs ``a``, ``b`` of keys that link the similar ``texts`` within each of ``groups`` (``bucket``, ``part``, ``key``)."""
    wanted = stored(groups.select("key").distinct(), "candidate-texts")
    sets = run_sets(texts.join(broadcast_if_small(wanted), "key", "left_semi").dropDuplicates(["key"]), width)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        names = group["key"].tolist()
        found = links_within([np.frombuffer(runs, np.uint32) for runs in group["runs"]], similarity) if len(names) > 1 else []
        return pd.DataFrame({"a": [names[i] for i, _ in found], "b": [names[j] for _, j in found]}, dtype=object)

    return groups.join(sets, "key").groupBy("bucket", "part").applyInPandas(link, "a binary, b binary").distinct()


def still_apart(members: DataFrame, large: DataFrame, classes: DataFrame, group_texts: int) -> DataFrame:
    """Groups in which those texts of a ``large`` bucket that are not in its main class meet all texts of the bucket.

    The bucket is dealt into rows of texts and the others among them into columns; each row meets each column once.
    """
    placed = members.join(broadcast_if_small(large), "bucket").join(broadcast_if_small(classes), "key", "left").select("bucket", "n", "key", F.coalesce("class_key", "key").alias("class_key"))
    sizes = placed.groupBy("bucket", "class_key").count().groupBy("bucket")
    main = sizes.agg(F.max_by("class_key", F.struct("count", "class_key")).alias("main"), (F.sum("count") - F.max("count")).alias("others")).where("others > 0")
    placed = placed.join(broadcast_if_small(stored(main, "apart")), "bucket")
    rows, columns = F.ceil(F.col("n") / group_texts), F.ceil(F.col("others") / group_texts)
    row, column = F.pmod(F.xxhash64("key", "bucket"), rows), F.pmod(F.xxhash64("bucket", "key"), columns)
    as_row = F.transform(F.sequence(F.lit(0).cast("long"), columns - 1), lambda c: row * columns + c)
    as_column = F.when(F.col("class_key") != F.col("main"), F.transform(F.sequence(F.lit(0).cast("long"), rows - 1), lambda r: r * columns + column))
    return placed.select("bucket", F.explode(F.array_union(as_row, F.coalesce(as_column, F.array().cast("array<long>")))).alias("part"), "key")


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``class_key``, the least key of its component, for every key in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every greater neighbour moves to the least neighbour, then every lesser one
    does. Each shortens paths while the number of links stays bounded; all of it runs as joins and grouped minima. Keys with
    more than one in ``HEAVY_KEYS`` of all link ends, of which there are fewer than that, are looked up by broadcast, so that
    the links of a large class stay spread over the tasks.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links"), None
    ends = 2 * edges.count()
    while True:
        both = edges.union(edges.select("v", "u"))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count("*").alias("n")), "least-neighbours")
        heavy = F.broadcast(least.where(F.col("n") * HEAVY_KEYS > ends))
        greater = both.where("v > u")
        moved = greater.join(heavy, "u").union(greater.join(heavy, "u", "left_anti").join(least, "u"))
        large = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v"))).where("u != v").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return stored(edges.select(F.col("u").alias("key"), F.col("v").alias("class_key")).union(edges.select("v", "v").distinct()), "classes")
        before, ends = now, 2 * now[0]


def text_key(text):
    """128 bits that stand for a text; equal texts only have equal keys."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def similar_classes(texts: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.9995, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """``key`` and ``class_key`` of all ``texts`` (``key``, ``text``; equal keys mean equal texts) that are similar to another one.

    A bucket of more than ``group_texts`` different texts is compared in parts. That joins almost all of its similar texts;
    those that are still apart then meet the whole bucket, so no link is lost.
    """
    keys = stored(band_keys(texts, width, *tune_bands(similarity, recall)), "bands")
    members = keys.select(F.explode("bands").alias("bucket"), "key")
    # Buckets with the same members are compared once.
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("who"), F.min("key").alias("leader")).where("n > 1")
    buckets = stored(buckets.groupBy("n", "who").agg(F.min_by("leader", "bucket").alias("leader"), F.min("bucket").alias("bucket")), "buckets")
    parts = F.ceil(F.col("n") / group_texts)
    # A large bucket is dealt out in parts, in another way for each band; its leader joins every part and so links them.
    dealt = members.join(broadcast_if_small(buckets.select("bucket", "n")), "bucket").select("bucket", F.pmod(F.xxhash64("key", "bucket"), parts).alias("part"), "key")
    large = buckets.where(F.col("n") > group_texts)
    leaders = large.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.col("leader").alias("key"))
    links = links_in_groups(stored(dealt.union(leaders).distinct(), "candidates"), texts, similarity, width)
    classes = components(links)
    if large.isEmpty():
        return classes
    rest = stored(still_apart(members, large.select("bucket", "n"), classes, group_texts), "apart-candidates")
    if rest.isEmpty():
        return classes
    known = classes.select(F.col("key").alias("a"), F.col("class_key").alias("b"))
    return components(links_in_groups(rest, texts, similarity, width).union(known))
