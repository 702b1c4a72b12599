"""Passages that several documents share: word for word wherever they stand, and paragraphs that are nearly the same.

Every run of the least number of words that also stands elsewhere is found, across line breaks and inside longer lines:
equal runs have an equal anchor (see ``repeated_strings``), so only runs whose anchor occurs again are compared, by hash.
Paragraphs with a few other words are found by the banded join of ``similar_texts``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterkit.llm.repeated_strings import anchored, anchors
from masterkit.llm.similar_texts import similar_classes, text_key
from masterkit.llm.storage import broadcast_if_small, stored
from masterkit.llm.textbytes import SpanHasher, Texts, lower_ascii, pieces, word_spans
from masterkit.llm.tokens import copied

# Runs of words that follow one another: places of the first and last one, and the code points they cover.
STRETCH = "doc_id long, words long, from long, to long, start int, end int, removed boolean, first_doc_id long, copies long"
LISTS_AT_ONCE = 20_000


def paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    """Paragraphs of ``min_words`` words or more: ``doc_id``, ``start`` and ``end`` (code points, end exclusive) and ``text``.

    A line of so many words is a paragraph; shorter lines that follow one another without a blank one are a paragraph together.
    """

    def run(batches):
        for batch in batches:
            for part in pieces(batch.column(1)):
                data = part.data
                starts = np.unique(np.concatenate([part.offsets[:-1], np.flatnonzero(data == 10) + 1]))
                starts = starts[starts < len(data)]
                ends = np.append(starts[1:], len(data))[: len(starts)]
                ends = ends - (data[ends - 1] == 10)
                words, _ = word_spans(part)
                n_words = np.searchsorted(words, ends) - np.searchsorted(words, starts)
                alone = (n_words >= min_words) | (n_words == 0)
                opens = alone | np.concatenate([[True], alone[:-1]])[: len(alone)] | np.isin(starts, part.offsets)
                starts, ends = starts[opens], ends[np.append(opens[1:], True)[: len(opens)]]
                enough = np.searchsorted(words, ends) - np.searchsorted(words, starts) >= min_words
                starts, ends = starts[enough], ends[enough]
                owner = part.owner(starts)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                first = points[part.offsets[owner]]
                text = copied(data, starts, ends - starts)
                offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + part.first)), pa.array(points[starts] - first), pa.array(points[ends] - first), pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(text.tobytes())])],
                    ["doc_id", "start", "end", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, start long, end long, text string")


def word_texts(part: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """``part`` with the hash of each word, in lower case, in place of its bytes; and where each word starts and ends."""
    starts, ends = word_spans(part)
    return Texts(SpanHasher(lower_ascii(part.data))(starts, ends), np.searchsorted(starts, part.offsets), part.first), starts, ends


def repeated_stretches(lists: pa.Table) -> pa.RecordBatch:
    """The stretches (``STRETCH``) of runs that occur more than once in ``lists``, which have all occurrences of their runs."""
    lists = lists.combine_chunks()
    runs, sizes = lists["runs"].combine_chunks().flatten().to_numpy(), pc.list_value_length(lists["runs"]).to_numpy()
    owner, ends = np.repeat(np.arange(len(lists)), sizes), np.cumsum(sizes)
    place = lists["at"].to_numpy()[owner] + np.arange(len(runs)) - (ends - sizes)[owner]
    doc = pc.fill_null(lists["doc_id"], -(1 << 63)).to_numpy()[owner]  # NULL comes first
    order = np.lexsort((place, doc, runs))
    opens = np.flatnonzero(np.concatenate([[True], runs[order[1:]] != runs[order[:-1]]])) if len(runs) else np.zeros(0, np.int64)
    counts = np.diff(np.append(opens, len(runs)))
    first, copies = np.empty_like(order), np.empty_like(order)
    first[order], copies[order] = np.repeat(order[opens], counts), np.repeat(counts, counts)
    removed = (doc != doc[first]) | (place != place[first])

    at = np.flatnonzero(copies > 1)
    follows = (np.diff(at) == 1) & (owner[at[1:]] == owner[at[:-1]]) & (removed[at[1:]] == removed[at[:-1]]) & (doc[first[at[1:]]] == doc[first[at[:-1]]])
    begins = np.flatnonzero(np.concatenate([[True], ~follows])) if len(at) else at
    opening, closing = at[begins], at[np.append(begins[1:], len(at)) - 1] if len(at) else at
    starts, stops = (lists[c].combine_chunks().flatten().to_numpy() for c in ("starts", "ends"))
    ids = lists["doc_id"].combine_chunks()
    columns = [
        ids.take(pa.array(owner[opening])), lists["words"].combine_chunks().take(pa.array(owner[opening])), pa.array(place[opening]), pa.array(place[closing]), pa.array(starts[opening]),
        pa.array(stops[closing]), pa.array(removed[opening]), ids.take(pa.array(owner[first[opening]])), pa.array(np.maximum.reduceat(copies[at], begins) if len(at) else copies[at])]
    return pa.RecordBatch.from_arrays(columns, [field.split(" ")[0] for field in STRETCH.split(", ")])


def stretches_by_anchor(batches):
    """``repeated_stretches`` of lists that come in the order of their anchors, some thousand at a time and whole anchors only."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LISTS_AT_ONCE:
            lists = pa.Table.from_batches(held)
            grams = lists["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))
            yield repeated_stretches(lists.slice(0, whole))
            held = lists.slice(whole).to_batches()
    if held:
        yield repeated_stretches(pa.Table.from_batches(held))


def repeats_of_frequent_anchors(listed: DataFrame) -> DataFrame:
    """As ``repeated_stretches``, one row for each run, for anchors with too many places for one task: counted by hash."""
    runs = listed.select("doc_id", "words", "at", F.posexplode(F.arrays_zip("runs", "starts", "ends")).alias("n", "run"))
    runs = runs.select("doc_id", "words", (F.col("at") + F.col("n")).alias("at"), F.col("run.runs").alias("run"), F.col("run.starts").alias("start"), F.col("run.ends").alias("end"))
    repeated = runs.groupBy("run").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first")).where("copies > 1")
    found = runs.join(broadcast_if_small(stored(repeated, "repeated-runs"), 2_000_000), "run")
    removed = ~F.struct("doc_id", "at").eqNullSafe(F.col("first"))
    return found.select("doc_id", "words", F.col("at").alias("from"), F.col("at").alias("to"), "start", "end", removed.alias("removed"), F.col("first.doc_id").alias("first_doc_id"), "copies")


def repeated_runs(docs: DataFrame, min_words: int, compared_at_once: int = LISTS_AT_ONCE) -> DataFrame:
    """Longest stretches in which every run of ``min_words`` words also stands elsewhere, in the columns of ``repeated_paragraphs``.

    Equal runs have the same anchor, so the runs near one anchor are compared in one task, if it has at most
    ``compared_at_once`` places.
    """
    gram = (min_words + 1) // 2

    def list_grams(batches):
        for batch in batches:
            for part in pieces(batch.column(0)):
                words, _, _ = word_texts(part)
                yield pa.RecordBatch.from_arrays([pa.array(anchors(words, SpanHasher(words.data), gram, min_words)[1])], ["gram"])

    def list_runs(batches):
        for batch in batches:
            for part in pieces(batch.column(1)):
                words, starts, ends = word_texts(part)
                hashed = SpanHasher(words.data)
                at, places, grams = anchored(words, hashed, gram, min_words)
                if not len(at):
                    continue
                # The runs of one anchor follow one another.
                first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
                owner = words.owner(at)
                points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                before = points[part.offsets[owner]]
                bounds = pa.array(np.append(first, len(at)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (
                    hashed(at, at + min_words).view(np.int64), (points[starts[at]] - before).astype(np.int32), (points[ends[at + min_words - 1]] - before).astype(np.int32))]
                whole = hashed(words.offsets[:-1], words.offsets[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[first] + part.first)), pa.array(whole[owner[first]]), pa.array(grams[first]), pa.array((at - words.offsets[owner])[first]), *lists],
                    ["doc_id", "words", "gram", "at", "runs", "starts", "ends"])

    again = docs.select("text").mapInArrow(list_grams, "gram long").groupBy("gram").agg(F.count("*").alias("places")).where("places > 1")
    listed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(list_runs, "doc_id long, words long, gram long, at long, runs array<long>, starts array<int>, ends array<int>")
    listed = stored(listed.join(broadcast_if_small(stored(again, "anchors"), 2_000_000), "gram"), "anchored-runs")
    usual = listed.where(F.col("places") <= compared_at_once).drop("places").repartition("gram").sortWithinPartitions("gram")
    found = usual.mapInArrow(stretches_by_anchor, STRETCH).union(repeats_of_frequent_anchors(listed.where(F.col("places") > compared_at_once)))
    # Stretches of neighbouring anchors that meet or overlap are one.
    own = ["doc_id", "words", "removed", "first_doc_id"]
    before = Window.partitionBy(*own).orderBy("from", "to")
    found = found.withColumn("opens", F.coalesce(F.col("from") > F.max("to").over(before.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True)))
    found = found.withColumn("stretch", F.sum(F.col("opens").cast("int")).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.groupBy(*own, "stretch").agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"), F.max("copies").alias("copies"))
    return found.select("doc_id", "start", "end", "removed", "first_doc_id", "copies")


def similar_paragraphs(docs: DataFrame, min_words: int, similarity: float, width: int) -> DataFrame:
    """Paragraphs that are similar to another one, in the columns of ``repeated_paragraphs``."""
    lines = paragraphs(docs, min_words).withColumn("key", text_key(F.col("text")))
    classes = similar_classes(lines, similarity, width)
    places = stored(lines.drop("text").join(broadcast_if_small(classes), "key", "left").withColumn("class_key", F.coalesce("class_key", "key")).drop("key"), "paragraphs")
    repeated = places.groupBy("class_key").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")).where("copies > 1")
    repeated = broadcast_if_small(stored(repeated, "repeated-paragraphs"))
    is_first = F.struct("doc_id", "start").eqNullSafe(F.col("first"))
    return places.join(repeated, "class_key").select("doc_id", "start", "end", (~is_first).alias("removed"), F.col("first.doc_id").alias("first_doc_id"), "copies")


def repeated_paragraphs(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """One row for each passage that occurs more than once: ``doc_id``, ``start``, ``end`` (code points, end exclusive),
    ``removed`` (false for the first occurrence, by ``doc_id`` and ``start``), that one's ``first_doc_id``, and ``copies``.

    Passages are all runs of ``min_words`` words or more that stand elsewhere too (ASCII case and white space aside), and
    paragraphs of that length with ``similarity`` or more of their runs of ``width`` words in common, also through others.
    Both are found within one document too, and may overlap; a run inside a similar paragraph is listed only if it is
    removed and the paragraph is not. NULL, empty and short texts have none; an empty table gives no rows.
    """
    similar = stored(similar_paragraphs(docs, min_words, similarity, width), "similar-paragraphs")
    around = similar.select(F.col("doc_id").alias("in_doc"), F.col("start").alias("from"), F.col("end").alias("to"), F.col("removed").alias("gone"))
    inside = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("from") <= F.col("start")) & (F.col("end") <= F.col("to")) & (F.col("gone") | ~F.col("removed"))
    return similar.union(repeated_runs(docs, min_words).join(around, inside, "left_anti"))
