"""Format conversations as training texts of a limited length, with the parts to learn from marked.

Running sums of turn tokens cut a conversation into windows of whole turns, each as full as its turns allow. Every window
starts with the system turn, then repeats the last turns before it up to a limit, then has its own turns. Only an assistant's text in its own window
counts for the loss, so each is learnt from once.

A turn is written ``<|turn|>role<|text|>...<|end|>``, a repeated one ``<|again|>role...``. Only a ``<|`` can start a mark;
inside roles and texts a backslash parts the two characters (and one more is added where backslashes already do), which
``plain`` takes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 512


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def rough_tokens(text: Column) -> Column:
    """Words, numbers and signs: a token count without a vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]")).cast("long")


def with_positions(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation (``place``) and add running sums of ``tokens`` (``until``).

    Sums run within blocks of turns and over the blocks' totals, so that one huge conversation is not one task's work.
    """
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**40))))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    sums = {"place": F.lit(1).cast("long"), "until": F.col("tokens")}
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(*[F.sum(v).alias(f"{k}_sum") for k, v in sums.items()])
    blocks = blocks.select(F.col("conv_id").alias("b_conv"), F.col("block").alias("b_block"), *[F.coalesce(F.sum(f"{k}_sum").over(before), F.lit(0)).alias(f"{k}_before") for k in sums])
    local = turns.select("*", *[F.sum(v).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{k}_here") for k, v in sums.items()])
    joined = local.join(blocks, F.col("conv_id").eqNullSafe(F.col("b_conv")) & (F.col("block") == F.col("b_block")))
    return joined.select(*turns.columns, *[(F.col(f"{k}_here") + F.col(f"{k}_before")).alias(k) for k in sums]).drop("block")


def with_windows(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """Add ``window``, the place of the first turn of each turn's window.

    A window takes turns as long as they fit beside the turns that it repeats. Blocks of turns are cut on their own.
    """
    placed = placed.withColumn("block", F.floor((F.col("place") - 1) / BLOCK_TURNS))
    start = F.col("until") - F.col("tokens")
    block = Window.partitionBy("conv_id", "block").orderBy(start)
    repeated = start - F.min(start).over(block.rangeBetween(-history, 0))
    # At the start of a block, the turns to repeat are in the one before.
    repeated = F.when((F.col("block") > 0) & (start - F.min(start).over(block) < history), history).otherwise(repeated)
    sizes = placed.select("conv_id", "block", "room", F.struct("place", "until", "tokens", repeated.cast("long").alias("repeated")).alias("turn"))
    sizes = sizes.groupBy("conv_id", "block", "room").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def add(done, turn):
        lead = F.when(turn["repeated"] + turn["tokens"] <= F.col("room"), turn["repeated"]).otherwise(0)
        new = F.struct(
            (turn["until"] - turn["tokens"] - lead).alias("base"), F.when(turn["place"] == 1, F.lit(budget).cast("long")).otherwise(F.col("room")).alias("room"),
            F.concat(done["windows"], F.array(turn["place"])).alias("windows"))
        return F.when(turn["until"] - done["base"] <= done["room"], done).otherwise(new)

    none = F.struct(F.lit(0).cast("long").alias("base"), F.lit(-1).cast("long").alias("room"), F.array().cast("array<bigint>").alias("windows"))
    cuts = sizes.select(F.col("conv_id").alias("c_conv"), F.col("block").alias("c_block"), F.aggregate("turns", none, add, lambda done: done["windows"]).alias("windows"))
    joined = placed.join(cuts, F.col("conv_id").eqNullSafe(F.col("c_conv")) & (F.col("block") == F.col("c_block")))
    return joined.withColumn("window", F.array_max(F.filter("windows", lambda w: w <= F.col("place")))).drop("c_conv", "c_block", "block", "windows")


def format_chats(turns: DataFrame, budget: int = 2048, history: int = 512, tokens=rough_tokens) -> DataFrame:
    """One row for each window: ``conv_id``, ``window`` (number of its first own turn), ``formatted``, and ``loss``, the spans
    of ``formatted`` to learn from (code points, end exclusive).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A NULL role or text counts as empty; a NULL turn comes first;
    turns with the same number follow by role and text, and repeated rows stay repeated. An empty table gives no rows.
    No text is cut: a turn longer than what the budget leaves has a window to itself that exceeds the budget.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", tokens(F.col("text")) + 4)
    first = turns.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("first"), F.count("*").alias("n_turns"))
    system = F.col("first.role") == "system"
    first = first.select(F.col("conv_id").alias("f_conv"), "n_turns", F.when(system, F.col("first.text")).alias("system"), F.when(system, F.col("first.tokens")).otherwise(0).alias("system_tokens"))
    known = turns.join(first, F.col("conv_id").eqNullSafe(F.col("f_conv"))).drop("f_conv")

    room = F.greatest(F.lit(budget) - F.col("system_tokens"), F.lit(budget // 4)).cast("long")
    own = Window.partitionBy("conv_id", "window")
    placed = with_windows(with_positions(known.withColumn("room", room)), budget, history).select(
        "*", (F.max("place").over(own) + 1).alias("next"), F.max("until").over(own).alias("window_until"))
    again = (F.col("window_until") - F.col("until") + F.col("tokens") <= history) & (F.col("next") <= F.col("n_turns")) & ~(F.col("system").isNotNull() & (F.col("place") == 1))
    uses = F.array(F.struct(F.col("window").alias("window"), F.lit(False).alias("again")), F.when(again, F.struct(F.col("next").alias("window"), F.lit(True).alias("again"))))
    used = placed.withColumn("use", F.explode(F.array_compact(uses)))
    parts = used.groupBy("conv_id", "use.window").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("use.again").alias("again"), "role", "text"))).alias("parts"), F.first("system").alias("system"), (F.sum("tokens") <= F.first("room")).alias("fits"))
    # A turn that leaves no room for repeated ones stands without them.
    parts = parts.withColumn("parts", F.when(F.col("fits"), F.col("parts")).otherwise(F.filter("parts", lambda p: ~p["again"])))
    kept = F.when((F.col("window") > 1) & F.col("system").isNotNull(), F.array(F.struct(F.lit(0).cast("long").alias("place"), F.lit(True).alias("again"), F.lit("system").alias("role"), F.col("system").alias("text"))))
    parts = parts.withColumn("parts", F.concat(F.coalesce(kept, F.slice("parts", 1, 0)), "parts"))

    written = F.transform("parts", lambda p: F.struct(
        F.concat(F.when(p["again"], "<|again|>").otherwise("<|turn|>"), escaped(p["role"]), F.lit("<|text|>")).alias("head"), escaped(p["text"]).alias("body"), (~p["again"] & (p["role"] == "assistant")).alias("learn")))
    end = "<|end|>"
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"))

    def add(done, part):
        start = done["at"] + F.length(part["head"])
        stop = start + F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("end")))
        return F.struct((stop + len(end)).alias("at"), F.when(part["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    parts = parts.select("conv_id", "window", written.alias("written"))
    return parts.select(
        "conv_id", "window", F.array_join(F.transform("written", lambda p: F.concat(p["head"], p["body"], F.lit(end))), "").alias("formatted"),
        F.aggregate("written", nothing, add, lambda done: done["spans"]).alias("loss"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """What formatted windows hold, a row for each conversation: its ``turns`` (role and text, in order), the texts under the
    loss mask (``learnt``), and ``formatted_chars``."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p.startswith("<|turn|>"))
    turn = F.transform(pieces, lambda p: F.struct(
        plain(F.substring_index(F.substring(p, 9, 2**31 - 1), "<|text|>", 1)).alias("role"), plain(F.substring(p, F.locate("<|text|>", p) + 8, 2**31 - 1)).alias("text")))
    learnt = F.transform("loss", lambda s: plain(F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    windows = formatted.select("conv_id", F.struct("window", turn.alias("turns"), learnt.alias("learnt")).alias("w"), F.length("formatted").cast("long").alias("chars"))
    chats = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return chats.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learnt").alias("learnt"), "formatted_chars")
