"""Chat conversations as training windows with a loss mask.

A conversation becomes one or more windows of formatted text that keep within
a token budget. Prefix sums of the turns' tokens cut it into spans of whole
turns; each window starts with the conversation's system turn, repeats up to
``history`` tokens of the turns before its span, and then holds the span. The
loss mask covers the assistant turns of the span alone, so that a turn which
a later window repeats is learned once.

Every turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside roles and texts get a backslash after their first character
(one more if they have some already), which ``unescape`` takes away again, so
no text can open or close a turn.

Defined cases: null roles and texts count as empty. Turns are ordered by turn
number, nulls first, then role and text; repeated rows are repeated turns.
A turn of more than half a window's room gets a window of its own and is never
cut, so one long turn doesn't change how the others are packed.
Columns other than the four named ones are dropped. Only built-in expressions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of a control string of common templates.
CONTROL = r"(\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|</?SYS>>)"
BUDGET, HISTORY = 2048, 256


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: four characters each, and its marks."""
    return F.ceil(F.length(text) / 4).cast("long") + 4


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window of every conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has
    ``conv_id``, ``window`` (from 1), ``formatted``, ``loss`` (an array of
    start and end offsets in ``formatted``, end exclusive, in code points),
    ``n_repeated`` (leading turns that earlier windows hold too) and
    ``n_tokens``.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    all_turns = Window.partitionBy("conv_id")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"tokens": turn_tokens(F.col("text")), "at": F.row_number().over(in_order)})
    rows = rows.withColumn("is_system", (F.col("at") == 1) & (F.col("role") == "system"))

    # The system turn goes into every window, so it takes part of each budget
    # instead of a place in the prefix sums. A turn of more than half of what is
    # left stands alone; the stretches between such turns are cut by their own.
    placed = rows.withColumn("own", F.when(F.col("is_system"), 0).otherwise(F.col("tokens")))
    placed = placed.withColumn("room", F.lit(budget - history) - F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(all_turns))
    placed = placed.withColumn("is_long", F.col("own") * 2 > F.col("room"))
    placed = placed.withColumn("stretch", 2 * F.count_if("is_long").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("is_long").cast("int"))
    placed = placed.withColumn("stretch", F.when(F.col("is_system"), F.coalesce(F.lead("stretch").over(in_order), F.lit(0))).otherwise(F.col("stretch")))

    # A span closes with the turn that crosses its share of the stretch; leaving
    # room for the longest turn there keeps it in budget and at least half full.
    whole = Window.partitionBy("conv_id", "stretch")
    in_stretch = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumns({"offset": F.coalesce(F.sum("own").over(in_stretch), F.lit(0)), "longest": F.max("own").over(whole), "total": F.sum("own").over(whole)})
    share = F.when(F.col("total") <= F.col("room"), F.col("total")).otherwise(F.greatest(F.col("room") - F.col("longest"), F.lit(0))) + 1
    placed = placed.withColumn("span", F.struct("stretch", F.floor(F.col("offset") / share).alias("part")))
    placed = placed.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("span")))

    # Turns at the end of a window are repeated in the next one as far as it has room.
    in_window = Window.partitionBy("conv_id", "window")
    placed = placed.withColumns(
        {
            "n_windows": F.max("window").over(all_turns),
            "filled": F.sum("own").over(in_window),
            "to_span_end": F.sum("own").over(in_window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    next_filled = F.max("filled").over(Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1))
    placed = placed.withColumn("past", F.least(F.lit(history), F.col("room") + history - next_filled))
    last = F.when(F.col("is_system"), F.col("n_windows")).when(F.col("to_span_end") <= F.col("past"), F.least(F.col("window") + 1, "n_windows")).otherwise(F.col("window"))
    copies = placed.withColumn("into", F.explode(F.sequence("window", last)))

    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP))
    body = escape(F.col("text"))
    copies = copies.withColumns({"head": F.length(head), "body": F.length(body), "piece": F.concat(head, body, F.lit(END)), "repeated": F.col("into") > F.col("window")})
    earlier = Window.partitionBy("conv_id", "into").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    copies = copies.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.col("head"))
    learned = (F.col("role") == "assistant") & ~F.col("repeated")
    windows = copies.groupBy("conv_id", F.col("into").alias("window")).agg(
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(learned, F.struct("start", (F.col("start") + F.col("body")).alias("end"))))).alias("loss"),
        F.count_if("repeated").alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
    )
    return windows.select("conv_id", "window", F.array_join("pieces.piece", "").alias("formatted"), "loss", "n_repeated", "n_tokens")


def window_turns(formatted: Column, n_repeated: Column) -> Column:
    """Role and text of the turns that a window is the first to hold."""
    pieces = F.split(formatted, r"<\|im_end\|>", -1)
    new = F.slice(pieces, n_repeated.cast("int") + 1, F.size(pieces) - 1 - n_repeated.cast("int"))
    return F.transform(
        new,
        lambda piece: F.struct(
            unescape(F.substring_index(F.substring(piece, F.lit(len(START) + 1), F.length(piece)), SEP, 1)).alias("role"),
            unescape(F.substring(piece, F.instr(piece, SEP) + len(SEP), F.length(piece))).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """The text under a window's loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
