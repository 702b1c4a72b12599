"""The documents that match each of many stored queries best, ranked by term frequencies in integer arithmetic.

An automaton of all terms of the queries reads each text once and counts every term at the same time, so documents need no
index. Terms stand in it between spaces, and everything that separates terms is a space in the text, so only whole terms
match. A first scan counts documents; a second one scores them, and each task keeps only the best for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterkit.llm.storage import stored
from masterkit.llm.tokens import copied

# Letters in lower case, digits and everything beyond ASCII stay; other characters separate terms.
TERM_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))
QUERY_BYTES = 8 << 20
SCORED_AT_ONCE = 1 << 21
SMOOTHING = 1000


def spaced_terms(text: str | None) -> bytes:
    """The terms of a text with a space or more around each."""
    return b" " + (text or "").encode().translate(TERM_BYTES) + b" "


class Queries:
    """Stored queries: their distinct terms, and for each term the queries that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        counts = [Counter(term.decode() for term in spaced_terms(text).split(b" ") if term) for text in texts]
        self.terms = sorted(set().union(*counts))
        number = {term: i for i, term in enumerate(self.terms)}
        found = np.array([(number[term], query, times) for query, terms in enumerate(counts) for term, times in terms.items()], np.int64).reshape(-1, 3)
        found = found[np.argsort(found[:, 0], kind="stable")]
        self.queries, self.times = found[:, 1], found[:, 2]
        self.counts = np.bincount(found[:, 0], minlength=len(self.terms))
        self.starts = np.cumsum(self.counts) - self.counts
        self.size = len(texts)

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        automaton.add_word("\0", 0)  # stands in no text, and lets queries without terms have an automaton too
        for i, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        return automaton


def term_counts(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """How many terms a text has; and which terms of the queries, and how often each."""
    spaced = spaced_terms(text)
    found = Counter(map(itemgetter(1), automaton.iter(spaced.decode())))
    solid = np.frombuffer(spaced, np.uint8) != 32
    return np.count_nonzero(solid[1:] & ~solid[:-1]), np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def corpus_counts(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the ``queries``."""
    n_terms = len(queries.terms)

    def run(batches):
        automaton, totals = queries.automaton(), np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                n, terms, _ = term_counts(automaton, text.as_py())
                totals[terms] += 1
                totals[n_terms:] += (n > 0, n)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["place", "total"])

    totals = np.zeros(n_terms + 2, np.int64)
    for row in docs.select("text").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row["place"]] = row["total"]  # one row for each term of the queries
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def best(found: np.ndarray, top: int) -> np.ndarray:
    """Of rows (query, score, without id, id), the ``top`` best of each query, in order."""
    found = found[np.lexsort((found[:, 3], found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < top]


def best_in_tasks(docs: DataFrame, queries: Queries, numbers: np.ndarray, top: int) -> DataFrame:
    """``number``, ``doc_id`` and ``score`` of the best documents of each task for each query; ``numbers`` are the queries' own."""
    documents, all_terms, holding = corpus_counts(docs, queries)
    weights = np.array([math.floor(SMOOTHING * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)

    def run(batches):
        automaton = queries.automaton()
        kept, bar = np.zeros((0, 4), np.int64), np.ones(queries.size, np.int64)
        together = max(1, SCORED_AT_ONCE // max(1, queries.size))
        for batch in batches:
            for first in range(0, len(batch), together):
                some = batch.slice(first, together)
                scores = np.zeros((len(some), queries.size), np.int64)
                for row, text in enumerate(some.column(1)):
                    n, terms, tf = term_counts(automaton, text.as_py())
                    if not len(terms):
                        continue
                    length = 100 - 25 + 25 * int(n) * documents // all_terms
                    value = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * length))
                    starts, counts = queries.starts[terms], queries.counts[terms]
                    np.add.at(scores[row], copied(queries.queries, starts, counts), np.repeat(value, counts) * copied(queries.times, starts, counts))
                rows, query = np.nonzero(scores >= bar)
                missing = some.column(0).is_null().to_numpy(zero_copy_only=False)
                ids = some.column(0).fill_null(0).to_numpy()
                kept = best(np.concatenate([kept, np.column_stack([query, scores[rows, query], missing[rows], ids[rows]])]), top)
                full = np.flatnonzero(np.bincount(kept[:, 0], minlength=queries.size) == top)
                bar[full] = kept[np.searchsorted(kept[:, 0], full, side="right") - 1, 1]
        ids = pa.array(kept[:, 3], mask=kept[:, 2] == 1)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[kept[:, 0]]), ids, pa.array(kept[:, 1])], ["number", "doc_id", "score"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, "number long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """For each row of ``items``, whole in the column ``item``, its ``top`` best documents: ``rank`` (from 1), ``doc_id``, ``score``.

    A document scores for each term of the item's ``text`` that it holds, repeats included: more for rare terms, for terms it
    repeats, and if it is short. Equal scores rank by ``doc_id``, NULL last. Only scores above 0 count, so items without terms
    (NULL, empty) and an empty table give no rows. Repeated documents rank one after another; repeated items each get their own rows.

    The texts of the items go to every task, so they are taken in blocks of some megabytes, each with its own scans.
    """
    rows = stored(items.select(F.monotonically_increasing_id().alias("number"), F.struct(*[items[c] for c in items.columns]).alias("item")), "ranked-items")
    size = rows.agg(F.sum(F.octet_length("item.text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = []
    for block in range(blocks):
        texts = rows.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "item.text").collect()
        numbers = np.array([row["number"] for row in texts], np.int64)
        found.append(stored(best_in_tasks(docs, Queries([row["text"] for row in texts]), numbers, top), "ranked-documents"))
    best_rows = found[0]
    for more in found[1:]:
        best_rows = best_rows.union(more)
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = best_rows.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(rows, "number").select("item", "rank", "doc_id", "score")
