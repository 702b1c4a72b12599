"""Quality rules whose cutoffs carry a guarantee: at most a stated share of good documents is rejected per stratum.

Each rule gives a document a level from 0 (fine) to 1000, on a fixed scale that makes the rules comparable; a document's
worst level counts. Labelled good documents show how many a cutoff would reject. Cutoffs are tried from the mildest on; one
is certified while the exact binomial test rules out that more than the allowed share of all good documents of that stratum
reaches it. The error probability is divided among the strata that have enough labels for any cutoff (Bonferroni); trying
cutoffs in a fixed order needs no further correction.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterkit.llm.storage import broadcast_if_small, stored
from masterkit.llm.textbytes import SpanHasher, Texts, is_space, mix, pieces, word_spans

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits")
# What each rule measures has the level 500 here: common limits for web texts, which don't depend on the labels.
RULES = {"symbols": 0.1, "repeated_lines": 0.3, "repeated_words": 0.5, "long_words": 5.0, "short_words": 2.0, "capitals": 0.3, "digits": 0.2}


def text_measures(texts: Texts) -> np.ndarray:
    """One row of MEASURES for each text."""
    data, n = texts.data, len(texts)
    starts, ends = word_spans(texts)
    owner = texts.owner(starts)
    solid = ~is_space(data)
    hashed = SpanHasher(data)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([texts.offsets[:-1][np.diff(texts.offsets) > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate([line_starts[1:], [len(data)]]) if len(line_starts) else line_starts
    line_ends = line_ends - (data[line_ends - 1] == 10)
    words_so_far = np.concatenate([[0], np.cumsum(solid)])
    worded = words_so_far[line_ends] > words_so_far[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = texts.owner(line_starts)
    lines = np.bincount(line_owner, minlength=n)
    _, first = np.unique(mix(hashed(line_starts, line_ends) + line_owner.astype(np.uint64)), return_index=True)
    repeated_lines = lines - np.bincount(line_owner[first], minlength=n)

    words = hashed(starts, ends)
    covered = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        same = np.flatnonzero(owner[2:] == owner[:-2])
        windows = mix(mix(mix(words[same] + owner[same].astype(np.uint64)) + words[same + 1]) + words[same + 2])
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        again = same[counts[inverse] > 1]
        for k in range(3):
            covered[again + k] = True
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))
    return np.stack([
        np.bincount(owner, minlength=n), texts.total(solid & ((data & 0xC0) != 0x80)), texts.total(symbols), lines, repeated_lines,
        np.bincount(owner[covered[: len(owner)]], minlength=n), texts.total((data >= 65) & (data <= 90)), texts.total((data >= 48) & (data <= 57)),
    ], axis=1).astype(np.int64)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add to each row of ``docs``, kept whole in the column ``row``, its stratum (NULL: empty) and its text measures."""
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"), docs["text"].alias("text"))
    schema = spark.createDataFrame([], ", ".join(f"{m} long" for m in MEASURES)).schema
    out = rows.select("row", "stratum").schema
    for field in schema:
        out = out.add(field)

    def run(batches):
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            found = [text_measures(part) for part in pieces(text)]
            table = np.concatenate(found) if found else np.zeros((0, len(MEASURES)), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(table[:, i]) for i in range(len(MEASURES)))], ["row", "stratum", *MEASURES])

    return rows.mapInArrow(run, out)


def base_failed() -> Column:
    """Too short, or mostly made of repeated runs of three words."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_levels() -> Column:
    """Map of rule to level, from the text measures."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    mean = F.col("word_chars") / words
    shares = {
        "symbols": F.col("n_symbols") / chars, "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words, "long_words": F.greatest(mean - 5, F.lit(0.0)), "short_words": F.greatest(5 - mean, F.lit(0.0)),
        "capitals": F.col("n_capitals") / chars, "digits": F.col("n_digits") / chars,
    }
    level = [F.floor(1000 * shares[rule] / (shares[rule] + limit)).cast("int") for rule, limit in RULES.items()]
    return F.map_from_arrays(F.array(*map(F.lit, RULES)), F.array(*level))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` draws of chance ``p``."""
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in log))


def certified_cutoff(levels: list[int], counts: list[int], share: float, error: float) -> int | None:
    """The lowest level from which on rejecting is proven to hit at most ``share`` of good documents; None if none is.

    ``counts`` has the good holdout documents at each of ``levels``.
    """
    total, rejected, best = sum(counts), 0, None
    at = dict(zip(levels, counts, strict=True))
    for level in range(1000, 0, -1):
        rejected += at.get(level, 0)
        if rejected > share * total or binomial_tail(rejected, total, share) > error:
            break
        best = level
    return best


def certified_cutoffs(measured: DataFrame, good: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum`` and ``cutoff``, the level from which on any rule rejects; a stratum with too few labels to certify one is left out.

    ``measured``: ``doc_id``, ``stratum`` and the text measures; ``good``: ``doc_id`` of labelled good documents.
    """
    holdout = measured.join(good.select("doc_id").distinct(), "doc_id", "left_semi").where(~base_failed())
    counts = stored(holdout.select("stratum", F.array_max(F.map_values(rule_levels())).alias("level")).groupBy("stratum", "level").count(), "worst-levels")
    # Strata are left out by their size alone, which says nothing about their levels.
    least = math.log(error) / math.log1p(-max_rejected)
    tests = max(1, counts.groupBy("stratum").agg(F.sum("count").alias("n")).where(F.col("n") >= least).count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = certified_cutoff(group.level.tolist(), group["count"].tolist(), max_rejected, error / tests)
        return pd.DataFrame({"stratum": group.stratum[:1], "cutoff": [cutoff]}).dropna()

    return stored(counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff int"), "cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured rows; a stratum without a cutoff has only the base rules."""
    joined = measured.join(broadcast_if_small(cutoffs), "stratum", "left")
    failed = F.map_keys(F.map_filter(rule_levels(), lambda rule, level: F.coalesce(level >= F.col("cutoff"), F.lit(False))))
    return joined.withColumn("base_failed", base_failed()).withColumn("failed_rules", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(failed)).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoff")


def quality_report(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the MEASURES, ``base_failed``, ``failed_rules``, ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). NULL and empty texts have no words and fail the base rules;
    repeated rows are judged alike, each in its own row; an empty table gives an empty report.
    """
    measured = stored(measure(docs).select("row.doc_id", "stratum", *MEASURES), "measures")
    return judge(measured, certified_cutoffs(measured, labels.where("quality = 1"), **limits)).drop("stratum")


def keep_good_documents(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the certified cutoff, with their columns as they were."""
    measured = measure(docs)
    cutoffs = certified_cutoffs(measured.select("row.doc_id", "stratum", *MEASURES), labels.where("quality = 1"), **limits)
    return judge(measured, cutoffs).where("kept").select("row.*")
