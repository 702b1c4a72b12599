"""Byte strings of a set length or more that occur more than once, anywhere in the corpus, with all their occurrences.

An enhanced suffix array of the whole corpus would be one global sort. Instead, each text picks anchors: of all strings of
half the set length within any window, the one with the least hash. Equal passages pick equal anchors, so every repeat
meets itself at one, and only suffixes at anchors that occur again are sorted. Within an anchor's suffixes, neighbours'
common prefixes give the tree of common-prefix intervals by one scan with a stack. An interval is a group of occurrences
that go on alike to the right; how far its members agree to the left, where they differ, bounds the maximal repeats.
The suffixes at one anchor are compared in memory. Where an anchor has too many of them, the strings of the set length that
picked it are counted by hash instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterkit.llm.similar_texts import text_key
from masterkit.llm.storage import broadcast_if_small, stored
from masterkit.llm.textbytes import SpanHasher, Texts, mix, pieces, text_bytes

SUFFIXES_AT_ONCE = 200_000
LOW = np.uint64((1 << 24) - 1)


def anchored(texts: Texts, hashed: SpanHasher, gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of each string of ``length`` and the place and hash of its anchor, the first of its least-hashed grams."""
    n = len(texts.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - gram + 1)
    hashes = hashed(at, at + gram)
    least, width, window = (hashes & ~LOW) | (at.astype(np.uint64) & LOW), 1, length - gram + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n - length + 1], least[window - width :][: n - length + 1])
    starts = np.flatnonzero(np.repeat(texts.offsets[1:], np.diff(texts.offsets))[: len(least)] - at[: len(least)] >= length)
    places = starts + (((least[starts] & LOW) - starts.astype(np.uint64)) & LOW).astype(np.int64)
    return starts, places, hashes[places].view(np.int64)


def anchors(texts: Texts, hashed: SpanHasher, gram: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length``."""
    _, places, hashes = anchored(texts, hashed, gram, length)
    found, first = np.unique(places, return_index=True)
    return found, hashes[first]


def beyond_two(keys: np.ndarray) -> np.ndarray:
    """Marks every value that two earlier ones equal."""
    order = np.argsort(keys, kind="stable")
    marks = np.zeros(len(keys), bool)
    marks[order[2:]] = keys[order[2:]] == keys[order[:-2]]
    return marks


def binary_rows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> pa.Array:
    """The bytes from each start on, read forwards (``step`` 1) or backwards (-1)."""
    ends = np.cumsum(lengths)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
    values = data[np.repeat(starts, lengths) + step * within]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def common_prefix(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``a`` and ``b``, of which only the first ``size`` bytes count."""
    differ = np.concatenate([a != b, np.ones((len(a), 1), bool)], axis=1)
    return np.minimum(differ.argmax(axis=1), np.minimum(a_size, b_size))


def prefix_intervals(common: np.ndarray) -> list[tuple[int, int, int]]:
    """(length, first, last) of every interval of sorted suffixes that share a prefix of that length and of no greater one.

    ``common[i]`` is the common prefix of suffixes ``i`` and ``i + 1``, -1 where they have none.
    """
    stack, found = [], []
    for i, size in enumerate([*common.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > size:
            length, first = stack.pop()
            found.append((length, first, i))
        if size >= 0 and (not stack or stack[-1][0] < size):
            stack.append((size, first))
    return found


def maximal_repeats(gram: np.ndarray, right: np.ndarray, right_size: np.ndarray, left: np.ndarray, left_size: np.ndarray, need: int) -> tuple[np.ndarray, ...]:
    """Occurrences of repeats around anchors: (suffix, bytes before the anchor's gram, bytes after it).

    Suffixes are sorted by ``gram`` and ``right``; ``left`` is read backwards. Bytes before and after sum to ``need`` or more.
    """
    common = common_prefix(right[:-1], right[1:], right_size[:-1], right_size[1:])
    common[gram[1:] != gram[:-1]] = -1
    intervals = np.array(prefix_intervals(common), np.int64).reshape(-1, 3)
    length, first, last = intervals.T
    two = last == first + 1
    a, b, after = first[two], last[two], length[two]
    before = common_prefix(left[a], left[b], left_size[a], left_size[b])
    long = before + after >= need
    found = [(x[long], before[long], after[long]) for x in (a, b)]
    for after, lo, hi in intervals[~two].tolist():
        # Neighbours in the order of what stands to the left agree most there.
        order = lo + np.argsort(left[lo : hi + 1].view(f"S{left.shape[1]}").ravel(), kind="stable")
        near = common_prefix(left[order[:-1]], left[order[1:]], left_size[order[:-1]], left_size[order[1:]])
        before = np.maximum(np.append(near, 0), np.insert(near, 0, 0))
        long = before + after >= need
        found.append((order[long], before[long], np.full(np.count_nonzero(long), after)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def strings_at(texts: DataFrame, grams: np.ndarray, gram: int, min_bytes: int) -> DataFrame:
    """Every string of ``min_bytes`` whose anchor is one of ``grams`` and that occurs again, in the columns of ``repeated_strings``."""

    def list_strings(batches):
        for batch in batches:
            for part in pieces(batch.column(1)):
                hashed = SpanHasher(part.data)
                starts, _, hashes = anchored(part, hashed, gram, min_bytes)
                wanted = np.isin(hashes, grams)
                starts, hashes = starts[wanted], hashes[wanted]
                owner = part.owner(starts)
                for some in np.array_split(np.arange(len(starts)), len(starts) // 100_000 + 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[some]), batch.column(0).take(pa.array(owner[some] + part.first)), pa.array((starts - part.offsets[owner])[some]), pa.array(hashed(starts[some], starts[some] + min_bytes).view(np.int64))],
                        ["repeat", "text_key", "start", "string"])

    strings = stored(texts.mapInArrow(list_strings, "repeat long, text_key binary, start long, string long"), "frequent-strings")
    again = stored(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    return strings.join(broadcast_if_small(again, 2_000_000), "string").select("repeat", "text_key", "start", (F.col("start") + min_bytes).alias("end"))


def repeated_strings(docs: DataFrame, min_bytes: int = 400, at_once: int = SUFFIXES_AT_ONCE) -> DataFrame:
    """Occurrences of maximal repeats of at least ``min_bytes`` bytes: ``repeat`` (the anchor they share), ``text_key`` of the
    text, ``start`` and ``end`` (bytes of its UTF-8 form, end exclusive). Together they cover every byte that lies in a
    string of ``min_bytes`` that also starts elsewhere.

    Occurrences in equal texts are listed once. NULL, empty and short texts have none; an empty table gives no rows.
    A repeat longer than ``2 * min_bytes`` is listed in overlapping parts, one for each anchor; at an anchor with more than
    ``at_once`` suffixes, every string of ``min_bytes`` is listed by itself.
    """
    gram = min_bytes // 2
    side = min_bytes - gram
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text")

    def list_grams(batches):
        for batch in batches:
            for part in pieces(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(anchors(part, SpanHasher(part.data), gram, min_bytes)[1])], ["gram"])

    def list_suffixes(batches):
        for batch in batches:
            for part in pieces(batch.column(1)):
                hashed = SpanHasher(part.data)
                at, hashes = anchors(part, hashed, gram, min_bytes)
                owner = part.owner(at)
                before = np.minimum(side, at - part.offsets[owner])
                after = np.minimum(side, part.offsets[owner + 1] - at - gram)
                # Two suffixes stand for all with the same surroundings; the others are repeats as they are and travel without them.
                known = beyond_two(mix(hashed(at - before, at + gram + after) + before.astype(np.uint64)))
                starts = at - part.offsets[owner]
                deal = np.where(known, mix(starts + owner).view(np.int64), hashes)
                for some in np.array_split(np.arange(len(at)), len(at) // 20_000 + 1):
                    kept = ~known[some]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owner[some] + part.first)), pa.array(hashes[some]), pa.array(deal[some]), pa.array(known[some]), pa.array((starts - before)[some]), pa.array((starts + gram + after)[some]),
                         binary_rows(part.data, at[some] - 1, before[some] * kept, -1), binary_rows(part.data, at[some] + gram, after[some] * kept)],
                        ["text_key", "gram", "deal", "known", "start", "end", "left", "right"])

    def padded(column):
        data, offsets = text_bytes(column)
        sizes = np.diff(offsets)
        table = np.zeros((len(sizes), side), np.uint8)
        table[np.arange(side) < sizes[:, None]] = data
        return table, sizes

    def whole(table):
        """Repeats that reach as far as the surroundings kept of each suffix."""
        return table.select(["gram", "text_key", "start", "end"]).rename_columns(["repeat", "text_key", "start", "end"]).to_batches()

    def match(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from whole(table.filter(table.column("known")))
            table = table.filter(pc.invert(table.column("known")))
            recent = table if held is None else pa.concat_tables([held.slice(max(0, len(held) - 2)), table])
            # Suffixes with the same surroundings follow one another; two of them are enough to be compared with others.
            same = np.ones(max(0, len(recent) - 1), bool)
            for name in ("gram", "left", "right"):
                column = recent.column(name).combine_chunks()
                same &= pc.equal(column.slice(1), column.slice(0, len(same))).to_numpy(zero_copy_only=False)
            third = np.concatenate([np.zeros(min(2, len(recent)), bool), same[1:] & same[:-1]])
            yield from whole(recent.filter(pa.array(third)))
            recent = recent.filter(pa.array(~third))
            held = recent if held is None else pa.concat_tables([held.slice(0, max(0, len(held) - 2)), recent])
            grams = held.column("gram").to_numpy()
            # An anchor's suffixes stay together.
            ready = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if ready:
                yield from matched(held.slice(0, ready))
                held = held.slice(ready)
        if held is not None and len(held):
            yield from matched(held)

    def matched(table):
        table = table.combine_chunks()
        gram_of = table.column("gram").to_numpy()
        if len(gram_of) < 2:
            return
        (left, left_size), (right, right_size) = (padded(table.column(c).chunk(0)) for c in ("left", "right"))
        at = table.column("start").to_numpy() + left_size
        which, before, after = maximal_repeats(gram_of, right, right_size, left, left_size, side)
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram_of[which]), table.column("text_key").chunk(0).take(pa.array(which)), pa.array(at[which] - before), pa.array(at[which] + gram + after)], ["repeat", "text_key", "start", "end"])

    again = stored(docs.select("text").mapInArrow(list_grams, "gram long").groupBy("gram").count().where("count > 1"), "anchors")
    suffixes = texts.mapInArrow(list_suffixes, "text_key binary, gram long, deal long, known boolean, start long, end long, left binary, right binary")
    suffixes = suffixes.join(broadcast_if_small(again.where(F.col("count") <= at_once).select("gram"), 2_000_000), "gram")
    found = suffixes.repartition("deal").sortWithinPartitions("gram", "right", "left").mapInArrow(match, "repeat long, text_key binary, start long, end long")
    # There is at most one such anchor for each ``at_once`` suffixes of the corpus, so their list is short.
    frequent = np.array([r.gram for r in again.where(F.col("count") > at_once).select("gram").collect()], np.int64)
    return found.union(strings_at(texts, frequent, gram, min_bytes)) if len(frequent) else found


def without_repeats(docs: DataFrame, min_bytes: int = 400, **options) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256`` of what is left after removing all repeated strings. A NULL text counts as empty."""
    spans = repeated_strings(docs, min_bytes, **options).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_key(F.col("text")).alias("text_key")).join(spans, "text_key", "left").select("doc_id", "text", "spans")

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for i, spans in enumerate(batch.column(2)):
                text = data[offsets[i] : offsets[i + 1]]
                gone = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid:
                    for name, change in (("start", 1), ("end", -1)):
                        np.add.at(gone, spans.values.field(name).to_numpy(), change)
                removed = np.cumsum(gone)[:-1] > 0
                runs = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].any())
                rows.append((len(text), int(removed.sum()), int(runs), hashlib.sha256(text[~removed].tobytes()).hexdigest()))
            n_bytes, n_removed, n_spans, digest = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digest, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
