"""Find documents that hold benchmark items, also with other numbers, names or units put in.

Texts become templates: numbers, names of any number of words and units turn into typed slots, all other words stay, in lower
case. Every run of ``WINDOW`` template words of an item is looked up among runs that lie end to end in the documents, which
finds any copied passage of ``2 * WINDOW - 1`` words with few rows; for shorter items, runs from every word of the documents
are looked up. Short items are also looked up whole, word for word, which finds those of less than ``WINDOW`` words. A hit tells how item and document line up. The words of the aligned
passage are then compared one by one: enough of the item's template must be there, and each slot value of the item must
always stand for the same value in the document, as in a re-parameterised question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterkit.llm.storage import broadcast_if_small, numbered_rows, stored

WINDOW = 7
SHORT = 2 * WINDOW - 1
# Repeated groups are possessive (++, *+): others recurse once for each repeat, and a long list of names or numbers overflows the stack.
PLAIN_WORDS = r"\p{L}[\p{L}\p{M}]*|\p{N}+(?:[.,]\p{N}+)*+"
# Capitalised words in a row are one name. A word that opens a sentence keeps the mark before it, to tell its capital from that of a name.
WORDS = r"\p{Lu}[\p{L}\p{M}]*(?:[ \t]+\p{Lu}[\p{L}\p{M}]*)++|(?:[.!?:\n][\s\"'(]*)?\p{L}[\p{L}\p{M}]*|\p{N}+(?:[.,]\p{N}+)*+"
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yard", "yards", "mile", "miles", "meter", "meters", "metre", "metres",
    "mg", "g", "kg", "gram", "grams", "kilogram", "kilograms", "ounce", "ounces", "pound", "pounds", "ton", "tons", "ml", "l", "liter",
    "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week",
    "weeks", "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degree", "degrees",
)


def surface_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))


def template_word(word: Column) -> Column:
    """``<number>``, ``<name>``, ``<unit>`` or the word in lower case."""
    first = F.substring(word, 1, 1)
    lower = F.lower(word)
    return (
        F.when(first.isin(*".!?:\n"), F.lower(F.ltrim(word, F.lit(".!?:\n\t\r\f\u000b \"'("))))
        .when(first == F.lower(first), F.when(first.between("0", "9"), "<number>").when(lower.isin(*UNITS), "<unit>").otherwise(lower))
        .otherwise("<name>"))


def window_hash(template: Column, start: Column) -> Column:
    return F.xxhash64(F.array_join(F.slice(template, start + 1, WINDOW), " "))


def windows(texts: DataFrame, key: str, step: int) -> DataFrame:
    """``key``, ``at`` and ``hash`` of the runs of template words that start at every ``step``-th word."""
    template = texts.select(key, F.transform(surface_words(F.col("text")), template_word).alias("template"))
    starts = F.when(F.size("template") >= WINDOW, F.sequence(F.lit(0), F.size("template") - WINDOW, F.lit(step)))
    return template.select(key, F.explode(F.transform(starts, lambda at: F.struct(at.alias("at"), window_hash(F.col("template"), at).alias("hash")))).alias("w")).select(key, "w.*")


def whole_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` where a document has all words of an item of less than ``SHORT`` words, in any case."""

    def words(texts, key):
        return texts.select(key, F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(PLAIN_WORDS), F.lit(0)).alias("words"))

    short = words(items, "item_id").where(F.size("words").between(1, SHORT - 1))
    short = stored(short.select("item_id", F.size("words").alias("n"), F.xxhash64(F.array_join("words", " ")).alias("hash")), "short-items")
    sizes = sorted(r.n for r in short.select("n").distinct().collect())
    if not sizes:
        return docs.select("doc_id").crossJoin(items.select("item_id")).where("false")
    starts = words(docs, "doc_id").select("doc_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))).alias("at"))
    runs = F.array(*[F.when(F.col("at") + n - 1 <= F.size("words"), F.xxhash64(F.array_join(F.slice("words", F.col("at"), n), " "))) for n in sizes])
    return starts.select("doc_id", F.explode(runs).alias("hash")).join(broadcast_if_small(short), "hash").select("doc_id", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.7) -> DataFrame:
    """One row for each document and benchmark item found in it: ``doc_id``, ``item_id``, ``share`` of the item's template
    words that the document has in place, and ``changed``, the number of slots with other values.

    An item found in several places counts by its best. Items of less than ``WINDOW`` words are found word for word only, as
    their templates fit many sentences. Texts that are NULL or empty match nothing; repeated rows give one result; empty tables give none. Columns other than the ids and texts are ignored.
    """
    items = benchmark.select("item_id", "text").distinct()
    asked = stored(windows(items, "item_id", 1).distinct(), "item-windows").withColumnRenamed("at", "item_at")
    hits = windows(docs, "doc_id", WINDOW).join(broadcast_if_small(asked), "hash")
    short = stored(asked.join(items.where(F.size(surface_words(F.col("text"))) < SHORT).select("item_id"), "item_id", "left_semi"), "short-item-windows")
    if not short.isEmpty():
        hits = hits.unionByName(windows(docs, "doc_id", 1).join(broadcast_if_small(short), "hash"))
    places = stored(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "aligned-items")

    # Compare word by word, reading again only the texts that have a hit.
    # Stored first, so that its broadcast does not wait, up to Spark's time limit, behind the scan for whole items.
    small = broadcast_if_small(stored(places.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "shift")).alias("places")), "places-by-document"))
    found = docs.select("doc_id", "text").join(small, "doc_id").select("doc_id", F.explode("places").alias("p"), surface_words(F.col("text")).alias("words"))
    from_word = F.greatest(F.col("p.shift"), F.lit(0))
    item_words = items.select("item_id", surface_words(F.col("text")).alias("item_words"))
    passages = found.select("doc_id", "p.*", "words", from_word.alias("from_word")).join(broadcast_if_small(item_words), "item_id")
    passages = passages.select("doc_id", "item_id", "item_words", F.slice("words", F.col("from_word") + 1, F.size("item_words") - (F.col("from_word") - F.col("shift"))).alias("there"), (F.col("from_word") - F.col("shift")).alias("skipped"))
    pairs = F.zip_with(F.slice("item_words", F.col("skipped") + 1, F.greatest(F.size("there"), F.lit(0))), "there", lambda a, b: F.struct(
        template_word(a).alias("template"), template_word(b).alias("found"), F.lower(a).alias("asked"), F.lower(b).alias("given")))
    passages = passages.select("doc_id", "item_id", F.size("item_words").alias("n_words"), F.filter(pairs, lambda p: p["template"] == p["found"]).alias("same"))
    slots = F.array_distinct(F.transform(F.filter("same", lambda p: p["template"].startswith("<")), lambda p: F.struct(p["template"].alias("template"), p["asked"].alias("asked"), p["given"].alias("given"))))
    passages = passages.select("doc_id", "item_id", (F.size("same") / F.col("n_words")).alias("share"), slots.alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(s["template"], s["asked"]))))
    changed = F.size(F.filter("slots", lambda s: s["asked"] != s["given"]))
    matches = passages.where(consistent & (F.col("share") >= min_share)).select("doc_id", "item_id", "share", changed.alias("changed"))
    matches = matches.union(whole_items(docs, items).select("doc_id", "item_id", F.lit(1.0), F.lit(0)))
    return matches.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("changed").alias("changed"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item.

    Rows are told apart by a number that is stored with them, so a clean row stays if it shares its ``doc_id`` with another, and
    a row without one goes if it holds an item. NULL and empty texts stay; an empty table stays empty.
    """
    rows = numbered_rows(docs)
    found = contaminated(rows.select(F.col("row_number").alias("doc_id"), "row.text"), benchmark, **options)
    leaked = stored(found.select(F.col("doc_id").alias("row_number")).distinct(), "leaked-rows")
    return rows.join(broadcast_if_small(leaked), "row_number", "left_anti").select("row.*")
