"""Chat logs reduced to their longest snapshots and rendered as training text.

A chat service that logs the whole conversation after each turn leaves many
records that are beginnings of longer ones.  A rolling hash over the turns
gives every beginning a fingerprint; conversations whose whole fingerprint is
the beginning of a longer one are removed, and of equal ones one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Turns rendered into one row; longer conversations continue in further rows.
TURNS_PER_ROW = 1000
PRINT = ("turns", "print_a", "print_b")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, number (1, 2, ... within the conversation), role and text.

    Rows logged twice count once.  Turns with the same number stand in the
    order of role and text.  Rows without conv_id form one conversation.
    """
    rows = conversations.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("number"), "role", "text")


def prefix_prints(turns: DataFrame) -> DataFrame:
    """For each turn, the fingerprint of the conversation up to it, and whether it is the last.

    The print joins two 64-bit hashes.  Each turn's hash includes its number, so
    combining them by exclusive or keeps the order.
    """
    order = Window.partitionBy("conv_id").orderBy("number")
    rolled = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a, b = (F.xxhash64(F.lit(seed), "number", F.col("role").isNull(), F.coalesce("role", F.lit("")), F.col("text").isNull(), "text") for seed in ("a", "b"))
    return turns.select(
        "conv_id",
        F.col("number").alias("turns"),
        F.bit_xor(a).over(rolled).alias("print_a"),
        F.bit_xor(b).over(rolled).alias("print_b"),
        F.lead("number").over(order).isNull().alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turns and copies (equal conversations, itself included) of those that no longer one begins with.

    Of equal conversations the smallest conv_id stays.
    """
    prints = prefix_prints(turns)
    whole = prints.filter("last").groupBy(*PRINT).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    beginnings = prints.filter("not last").select(*PRINT).distinct()
    return whole.join(beginnings, list(PRINT), "left_anti").select("conv_id", "turns", "copies")


def _rendered(turn: Column) -> Column:
    """One turn between markers; markers inside its text are broken up."""
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), text, F.lit("<|end|>\n"))


def format_conversations(conversations: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """conv_id, part, turns, copies and text of each maximal conversation.

    `part` counts from 0; `turns` is the length of the whole conversation.
    """
    turns = numbered_turns(conversations)
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "_kept")
    rows = turns.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")))
    part = F.floor((F.col("number") - 1) / turns_per_row).cast("int").alias("part")
    grouped = rows.groupBy("conv_id", part, "turns", "copies").agg(F.array_sort(F.collect_list(F.struct("number", "role", "text"))).alias("_turns"))
    return grouped.withColumn("text", F.array_join(F.transform("_turns", _rendered), "")).drop("_turns")
