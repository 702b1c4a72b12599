"""Ready-made runs of the operators over a folder of Parquet tables, each returning its whole result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterkit.llm import (
    chat_format,
    decontaminate,
    fingerprints,
    language_model,
    near_duplicates,
    packing,
    quality,
    ranked_search,
    repeated_paragraphs,
    repeated_strings,
    secret_scan,
    training_order,
    vector_codes,
)
from masterkit.llm.storage import new_folder
from masterkit.session import read_table


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    report = quality.quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets as ``kind:start:end``, with counts of the known shapes and a digest of their spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("row.doc_id", *counts[:3], F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), counts[3])


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the text to learn from, for each one."""
    chats = chat_format.read_chats(chat_format.format_chats(turns))
    turn_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turn_text.cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, as it stands or with other numbers, names and units."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary shards in training order; returns the index of their sequences."""
    return training_order.write_shards(read_table(spark, folder, "documents"), new_folder(spark, "shards"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents"))


def shared_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a paragraph that stands in the documents more than once."""
    return repeated_paragraphs.repeated_paragraphs(read_table(spark, folder, "documents"))


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur elsewhere too."""
    return repeated_strings.without_repeats(read_table(spark, folder, "documents"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of nine tenths of them; the other tenth is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, in hexadecimal digits, and the component of documents with similar ones."""
    classes = fingerprints.fingerprint_classes(read_table(spark, folder, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as eight codes, what that loses for it and for all vectors of its label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    coded = vector_codes.with_group_error(vector_codes.encode_vectors(vectors, codebooks), "label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select("row.vec_id", F.lower(F.hex("codes")).alias("code"), "error", F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))


def best_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    ranked = ranked_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return ranked.select("item.item_id", "rank", "doc_id", "score")
