"""Render logged conversations, keeping only those that no longer one continues.

Chat logs often store a snapshot after every turn.  A rolling hash over the turns identifies
every beginning of a conversation, and an anti-join drops conversations that are the
beginning of a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEMPLATE = "<|im_start|>%s\n%s<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of conversations that are not the beginning of a longer one.

    ``turns`` has (conv_id, turn, role, text).  Turns repeated in a log count once, turns
    without a number come first, and NULL role or text equals only NULL.  Of equal
    conversations the smallest conv_id stays, ``copies`` telling how many there were.  Rows
    without conv_id belong to no conversation.
    """
    # 128 bits in two halves; xor of position-tagged hashes can be carried forward turn by turn.
    content = ["role", F.col("role").isNull(), "text", F.col("text").isNull()]
    hashed = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.xxhash64(F.lit(1), *content).alias("h1"), F.xxhash64(F.lit(2), *content).alias("h2"))
        .distinct()
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = hashed.withColumn("n", F.row_number().over(order))
    prefixes = numbered.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "h1")).over(rolling).alias("p1"),
        F.bit_xor(F.xxhash64("n", "h2")).over(rolling).alias("p2"),
        (F.lead("n").over(order).isNull()).alias("whole"),
    )
    # One row per distinct beginning, summed on every task first: an opening that a third of
    # all conversations share is one row here.
    per_prefix = prefixes.groupBy("n", "p1", "p2").agg(
        F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id"),
        F.count_if("whole").alias("copies"),
        F.bool_or(~F.col("whole")).alias("continued"),
    )
    whole = per_prefix.where("conv_id is not null")
    continued = per_prefix.where("continued").select("n", "p1", "p2")
    return whole.join(continued, ["n", "p1", "p2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "copies")


def render(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One training text per maximal conversation: (conv_id, n_turns, copies, text).

    Each turn is rendered by ``template`` from its role and text, NULL as empty, and the
    turns are joined by line breaks.  Other columns of ``turns`` are not used.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns)
    line = F.format_string(template, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    content = ["role", F.col("role").isNull(), "text", F.col("text").isNull()]
    order = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        F.xxhash64(F.lit(1), *content).alias("h1"),
        F.xxhash64(F.lit(2), *content).alias("h2"),
        line.alias("line"),
    )
    # A conversation becomes one value, so it has to fit into one row.
    lines = turns.join(kept, "conv_id").select("conv_id", "n_turns", "copies", order.alias("line")).distinct()
    return lines.groupBy("conv_id", "n_turns", "copies").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("line")), lambda x: x["line"]), "\n").alias("text")
    )
