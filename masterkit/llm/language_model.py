"""Score texts with a word-pair model of the corpus, held as a backoff automaton.

Each word that was seen in training is a state. Its arcs are the words seen after it, weighted with their interpolated
probability; its failure arc, taken for any other word, costs ``backoff`` and leads to the root, whose arcs are all words
(and one for unknown words). A text is read once from left to right, from state to state, adding up log-probabilities.

The vocabulary grows with the corpus, so no task holds the whole automaton. Texts are dealt into blocks; a block asks for
the counts of just the words and pairs that stand in it, and builds its own part. Counts travel as sorted arrays by hash
range, so a frequent word is one entry for each block, not a row for each occurrence.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterkit.llm.textbytes import SpanHasher, Texts, lower_ascii, mix, pieces, word_spans

BLOCK_BYTES = 12 << 20
END = np.uint64(0x5EED0E0D0F7E8700)
KEY_BITS = 48


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text and its end, with the text of each."""
    starts, ends = word_spans(texts)
    owner = texts.owner(starts)
    out = np.full(len(starts) + len(texts), END, np.uint64)
    out[np.arange(len(starts)) + owner] = SpanHasher(lower_ascii(texts.data))(starts, ends)
    return out, np.repeat(np.arange(len(texts)), np.bincount(owner, minlength=len(texts)) + 1)


def block_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys (even: words, odd: pairs with the word before) and the text of every token of a column. A text starts after an end."""
    words, pairs, owners = [], [], []
    for part in pieces(column):
        word, owner = tokens(part)
        words.append((word >> np.uint64(64 - KEY_BITS)) & ~np.uint64(1))
        pairs.append((mix(np.concatenate([[END], word[:-1]]) * np.uint64(3) + word) >> np.uint64(64 - KEY_BITS)) | np.uint64(1))
        owners.append(owner + part.first)
    return np.concatenate(words), np.concatenate(pairs), np.concatenate(owners)


def block_counts(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys of a block, their counts in its training texts, and each token's word and pair among the keys."""
    words, pairs, owner = block_keys(table.column("text").combine_chunks())
    keys, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    learn = table.column("learn").to_numpy()[owner]
    counts = np.bincount(at[np.concatenate([learn, learn])], minlength=len(keys))
    return keys, counts, at[: len(words)], at[len(words) :], owner


PACKED = ("high", "low", "counts", "high_counts")


def packed(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Sorted keys and 64-bit counts as bytes, cut into halves: the high halves of keys hardly change, and those of counts are
    left out if there are none."""
    high_counts = (counts.astype(np.uint64) >> np.uint64(32)).astype(np.uint32)
    halves = ((keys >> np.uint64(32)).astype(np.uint16), keys.astype(np.uint32), counts.astype(np.uint64).astype(np.uint32), high_counts if high_counts.any() else high_counts[:0])
    return {name: half.tobytes() for name, half in zip(PACKED, halves, strict=True)}


def unpacked(high: bytes, low: bytes, counts: bytes, high_counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    whole = np.frombuffer(counts, np.uint32).astype(np.int64)
    if high_counts:
        whole += np.frombuffer(high_counts, np.uint32).astype(np.int64) << 32
    return (np.frombuffer(high, np.uint16).astype(np.uint64) << np.uint64(32)) | np.frombuffer(low, np.uint32), whole


def vocabulary_totals(docs: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the texts with ``learn``."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch.column(0), 8 << 20):
                keys, counts = np.unique(tokens(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    words = docs.where("learn").select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return n, distinct


def score_texts(docs: DataFrame, learn: Column, backoff: float = 0.8, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Train on the rows of ``docs`` where ``learn`` holds and score all rows.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (each token
    by its own smoothed frequency) and ``score`` (the automaton), both as log10 probabilities of the whole text.
    NULL and empty texts are an end alone; repeated rows count and are scored each; a NULL ``learn`` is false; an empty table
    gives no rows. With no training text all tokens are unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    train_tokens, distinct = vocabulary_totals(docs)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    shard_bits = max(1, blocks - 1).bit_length()
    mass = train_tokens + 0.1 * (distinct + 1)
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        keys, counts, *_ = block_counts(table)
        shards = 1 << shard_bits
        cuts = np.searchsorted(keys, np.arange(shards + 1, dtype=np.uint64) << np.uint64(KEY_BITS - shard_bits))
        rows = [{"shard": i, "block": table.column("block")[0].as_py(), **packed(keys[a:b], counts[a:b])} for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int32()), ("block", pa.int32()), *((name, pa.binary()) for name in PACKED)]))

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        """Sum a shard's counts over all blocks; each block gets those that differ from its own."""
        asked = [unpacked(*row) for row in zip(*(group[name] for name in PACKED), strict=True)]
        keys, at = np.unique(np.concatenate([k for k, _ in asked]), return_inverse=True)
        totals = np.bincount(at, weights=np.concatenate([c for _, c in asked])).astype(np.int64)
        rows, start = [], 0
        for block, (own_keys, own) in zip(group.block, asked, strict=True):
            total = totals[at[start : start + len(own_keys)]]
            start += len(own_keys)
            other = total != own
            rows.append({"block": block, **packed(own_keys[other], total[other])})
        return pd.DataFrame(rows)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({f.name: pa.array([], f.type) for f in result})
        keys, counts, word, pair, owner = block_counts(texts)
        counts = counts.astype(np.float64)
        for row in zip(*(answers.column(c).to_pylist() for c in PACKED), strict=True):
            asked, totals = unpacked(*row)
            counts[np.searchsorted(keys, asked)] = totals
        seen = counts[word]
        root = (seen + 0.1) / mass
        # The state before a text is an end, whose count is asked for like any other; so is each word's own.
        state = np.concatenate([seen[-1:], seen[:-1]])
        known = state > 0
        arc = np.where(known, backoff * root + (1 - backoff) * counts[pair] / np.maximum(state, 1), root)
        n = len(texts)
        per_text = [np.bincount(owner, minlength=n), np.bincount(owner[seen > 0], minlength=n), np.full(n, train_tokens), np.bincount(owner, np.log10(root), n), np.bincount(owner, np.log10(arc), n)]
        return pa.Table.from_arrays([texts.column("doc_id"), texts.column("learn"), *map(pa.array, per_text)], schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    questions = blocked.groupBy("block").applyInArrow(ask, "shard int, block int, high binary, low binary, counts binary, high_counts binary")
    answers = questions.groupBy("shard").applyInPandas(answer, "block int, high binary, low binary, counts binary, high_counts binary")
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
