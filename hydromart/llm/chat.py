"""Chat transcripts as training windows of a bounded number of words, in SQL functions only.

Prefix sums of the turns' words cut a conversation into turn-aligned spans.  A window
holds the leading system turn, some history repeated from the window before, and its own
span; all three count towards its budget.  Only assistant turns of the own span count for
the loss, so each counts once.

A turn is written as ``<turn role``, a line feed, the text and ``</turn>``, again with a
line feed.  Inside roles and texts a backslash becomes ``\\b`` and the ``<`` of a turn mark
``\\l``; a line feed in a role becomes ``\\e``.  Reading replaces them in the opposite order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\b")), "<(/?turn)", r"\\l$1")


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``conv_id, window, text, repeated, loss``: the formatted windows of each conversation.

    ``budget`` bounds the words of a window, role names included, and ``history`` those of
    the repeated turns.  Only a window with a single turn of its own can exceed the budget:
    one that does not fit beside the system turn stays whole.  A system turn of more than
    half the budget stands in the first window only.  ``repeated`` counts the turns at the
    window's start that an earlier window has already.  ``loss`` lists the masked-in parts
    as ``start`` (from 0) and ``length`` in code points.

    Turns are ordered by ``turn``; rows that share a number are ordered by role and text
    and all stay.  Null roles and texts count as empty, a null ``conv_id`` is a
    conversation of its own.  Other columns are ignored.
    """
    if history >= budget // 2:
        raise ValueError("history must be less than half the budget")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    words = F.regexp_count("text", F.lit(r"\S+")).cast("long") + 1
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumns({"n": F.row_number().over(order), "words": words})
              .withColumns({"end": F.sum("words").over(so_far), "system": (F.col("n") == 1) & (F.col("role") == "system")})
              .withColumn("kept", F.first(F.when(F.col("system") & (F.col("words") <= budget // 2), F.col("words"))
                                          .otherwise(0)).over(so_far)))
    # spans begin at multiples of what system turn and history leave; the turn that crosses into
    # the next span may use up the history's room, and else has a window of its own
    room, before = budget - history - F.col("kept"), F.col("end") - F.col("words")
    alone = (F.col("n") > 1) & (F.pmod(before, room) + F.col("words") > budget - F.col("kept"))
    placed = (placed.withColumns({"before": before, "window": 2 * F.floor(before / room) + alone.cast("long")})
              .withColumn("own", F.sum("words").over(Window.partitionBy("conv_id", "window"))))
    header = F.concat(F.lit("<turn "), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\e")), F.lit("\n"))
    body = escaped(F.col("text"))
    # where the next window begins tells which turns it repeats; at most the next one does
    later = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, Window.unboundedFollowing)
    written = (placed.withColumns({"header": header, "body": body})
               .withColumn("next", F.min(F.struct("window", "before", "own")).over(later)))
    again = (F.col("next").isNotNull() & ~F.col("system") & (F.col("next.before") - F.col("before")
             <= F.least(F.lit(history), budget - F.col("kept") - F.col("next.own"))))
    piece = F.struct("n", F.concat("header", "body", F.lit(END)).alias("written"),
                     F.length("header").alias("skip"), F.length("body").alias("length"),
                     (F.col("role") == "assistant").alias("loss"), (F.col("system") & (F.col("kept") > 0)).alias("retained"))
    own = written.select("conv_id", "window", F.lit(False).alias("old"), piece.alias("piece"))
    copies = written.where(again).select("conv_id", F.col("next.window").alias("window"), F.lit(True).alias("old"),
                                         piece.alias("piece"))
    grouped = (own.unionByName(copies).groupBy("conv_id", "window")
               .agg(F.sort_array(F.collect_list(F.struct("piece.n", "old", "piece"))).alias("pieces")))
    first = F.first("pieces").over(Window.partitionBy("conv_id").orderBy("window"))
    system = F.filter(first, lambda p: p["piece"]["retained"])
    system = F.transform(system, lambda p: F.struct(p["n"].alias("n"), F.lit(True).alias("old"), p["piece"].alias("piece")))
    full = grouped.withColumn("pieces", F.when(F.col("window") > 0, F.concat(system, "pieces")).otherwise(F.col("pieces")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    mask = F.aggregate("pieces", start, lambda a, p: F.struct(
        (a["at"] + F.length(p["piece"]["written"])).alias("at"),
        F.when(p["piece"]["loss"] & ~p["old"],
               F.concat(a["loss"], F.array(F.struct((a["at"] + p["piece"]["skip"]).alias("start"),
                                                    p["piece"]["length"].alias("length")))))
        .otherwise(a["loss"]).alias("loss")))
    return full.select("conv_id", "window",
                       F.array_join(F.transform("pieces", lambda p: p["piece"]["written"]), "").alias("text"),
                       F.size(F.filter("pieces", lambda p: p["old"])).alias("repeated"), mask["loss"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read :func:`chat_windows` back: one row per conversation.

    ``turns`` is an array of ``role, text`` without repeats, ``loss_text`` all text under
    the loss mask, ``formatted_chars`` the length of all windows.
    """
    parts = F.slice(F.split("text", END), F.col("repeated") + 1, F.greatest(F.size(F.split("text", END)) - 1 - F.col("repeated"), F.lit(0)))
    turns = F.transform(parts, lambda t: F.struct(
        unescaped(F.replace(F.substring_index(F.substr(t, F.lit(7)), "\n", 1), F.lit("\\e"), F.lit("\n"))).alias("role"),
        unescaped(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))
    loss = F.array_join(F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", F.struct("window", turns.alias("turns"), loss.alias("loss")).alias("w"),
                          F.length("text").cast("long").alias("chars"))
    return (read.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten(F.col("w.turns")).alias("turns"),
                    F.array_join(F.col("w.loss"), "").alias("loss_text"), "formatted_chars"))
