"""Near-duplicate documents, found by MinHash (see ``similar_texts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterkit.llm.similar_texts import similar_classes, text_key
from masterkit.llm.storage import broadcast_if_small, numbered_rows, stored


def class_members(docs: DataFrame, ids: list[str], similarity: float = 0.8, width: int = 5) -> DataFrame:
    """The columns ``ids`` and ``class_key`` of each row of ``docs``; the key is NULL for a text without words."""
    keyed = docs.select(*ids, "text", text_key(F.col("text")).alias("key"))
    classes = similar_classes(keyed, similarity, width)
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    members = keyed.select(*ids, F.when(worded, F.col("key")).alias("key")).join(broadcast_if_small(classes), "key", "left")
    return stored(members.select(*ids, F.coalesce("class_key", "key").alias("class_key")), "members")


def duplicate_classes(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``class_id`` and ``class_size``.

    Documents that share ``similarity`` of their runs of ``width`` words are in one class, also through others; its id is
    its least ``doc_id``. Equal texts, repeated rows among them, are in one class. A text without words (NULL, empty) is in
    a class of its own. A NULL ``doc_id`` has the class of its text. An empty table gives no rows.
    """
    members = class_members(docs, ["doc_id"], similarity, width)
    ids = members.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    # Only classes of several documents are looked up, so that a class with many of them is not one task's work.
    joined = members.join(broadcast_if_small(stored(ids.where("class_size > 1"), "class-ids")), "class_key", "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class: the one with the least ``doc_id``, if any has one, and the first of its repeated rows.

    Rows are told apart by a number that is stored with them, so neither repeated nor missing ids matter.
    """
    rows = numbered_rows(docs)
    members = class_members(rows.select("row_number", "row.doc_id", "row.text"), ["doc_id", "row_number"], **options)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number")
    first = members.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.select("class_key", F.col("first.row_number").alias("kept")), "kept-documents")
    spare = stored(members.join(broadcast_if_small(first), "class_key").where("row_number != kept").select("row_number"), "spare-documents")
    return rows.join(broadcast_if_small(spare), "row_number", "left_anti").select("row.*")
