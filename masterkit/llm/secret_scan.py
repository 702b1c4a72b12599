"""Find credentials in texts: known shapes, and strings that a tokenizer can hardly shorten.

A byte-pair vocabulary packs several characters of prose, code or names into a token, but little more than one of a
random string. Long strings with few characters per token are therefore reported as ``random``, after setting aside what
is random and yet harmless: digests of the usual lengths, UUIDs, plain numbers, and names made of words and numbers, if the
vocabulary shortens the words.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.llm.tokens import ColumnTokenizer, vocabulary

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")
HARMLESS = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"  # MD5, SHA-1 and SHA-2 digests
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"  # UUID
    r"|[0-9+/_=-]+)",  # numbers, dates, rules
    re.IGNORECASE)
NAME = re.compile(r"[+/_=-]*(?:[a-z]+[0-9]{0,4}|[0-9]+)(?:[+/_=-]+(?:[a-z]+[0-9]{0,4}|[0-9]+))*[+/_=-]*", re.IGNORECASE)
LETTERS = re.compile(r"[A-Za-z]{3,}")  # shorter words cannot be shortened, and hold little
CASED = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def is_name(text: str, tokenizer: ColumnTokenizer, chars_per_token: float) -> bool:
    """Whether ``text`` is made of numbers and of words, also in camel case, that have enough characters per token."""
    if not NAME.fullmatch(text):
        return False
    words = [part for word in LETTERS.findall(text) for part in CASED.findall(word)]
    return sum(map(len, words)) >= chars_per_token * sum(len(tokenizer.encode(word)) for word in words)


def secret_spans(text: str, tokenizer: ColumnTokenizer, chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, number of the kind in KINDS, end) of all secrets, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    starts, ends = [], []  # of the known spans, overlapping ones as one
    for start, _, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if HARMLESS.fullmatch(m[0]) or (before and m.start() < ends[before - 1]):
            continue
        if len(m[0]) < chars_per_token * len(tokenizer.encode(m[0])) and not is_name(m[0], tokenizer, chars_per_token):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, chars_per_token: float = 1.9, tokenizer_dir: str | None = None) -> DataFrame:
    """Each row of ``docs``, kept whole in the column ``row``, with the spans of its secrets (code points, end exclusive).

    NULL and empty texts have none; repeated rows are scanned alike; an empty table gives no rows.
    """
    path = vocabulary(tokenizer_dir)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        tokenizer = ColumnTokenizer(path)
        for batch in batches:
            spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secret_spans(text.as_py() or "", tokenizer, chars_per_token)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type)], ["row", "spans"])

    span = T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType())
    return rows.mapInArrow(run, rows.select("row").schema.add("spans", T.ArrayType(span)))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, follows the new text."""
    found = find_secrets(docs, **options)
    # Spans may overlap: each adds a mark and the text up to the next span only from where the last one ended.
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def cut(done, span):
        new = span["start"] >= done["at"]
        plain = F.when(new, F.concat(F.substring("row.text", done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int")), F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["text"], plain).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate("spans", start, cut, lambda done: F.concat(done["text"], F.substring("row.text", done["at"].cast("int") + 1, 2**31 - 1)))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    changed = found.select("row", "spans", text.alias("clean_text"))
    columns = []
    for name in docs.columns:
        column = F.col(f"row.`{name}`")
        if name == "text":
            column = F.col("clean_text")
        elif name == "n_chars":
            column = F.when(F.size("spans") > 0, F.length("clean_text").cast(docs.schema[name].dataType)).otherwise(column)
        columns.append(column.alias(name))
    return changed.select(*columns)
