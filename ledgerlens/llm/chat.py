"""Chat formatting that keeps only the longest snapshot of each logged conversation.

A chat log often stores a conversation again after each turn. Each turn gets a hash
of all turns up to it. A conversation whose last such hash also occurs in the middle of
another one is an earlier snapshot of it and goes; of equal conversations the
smallest id stays. What is left is rendered as one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch

TURN, ROLE_END, TURN_END = "<|", "|>\n", "\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Adds depth (place in the conversation, from 1), p1 and p2 (128 bits over all turns up to this one).

    Turns are ordered by number, role and text, so repeated numbers have a fixed order.
    The hash of each turn covers its place, so that combining them by exclusive or keeps the order.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "depth", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))).over(so_far)

    return turns.withColumn("depth", F.row_number().over(order)).withColumns({"p1": rolling(1), "p2": rolling(2)})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and turns of each conversation that no other one continues or repeats with a smaller id."""
    scratch = Scratch(turns.sparkSession, "chat")
    hashed = scratch.keep(prefix_hashes(turns.select("conv_id", "turn", "role", "text")).select("conv_id", "depth", "p1", "p2"), "prefixes")
    whole = hashed.groupBy("conv_id").agg(F.max(F.struct("depth", "p1", "p2")).alias("_all")).select("conv_id", "_all.*")
    inner = hashed.join(whole.select("conv_id", F.col("depth").alias("_turns")), "conv_id").filter("depth < _turns")
    return (whole.groupBy("depth", "p1", "p2").agg(F.min("conv_id").alias("conv_id"))
            .join(inner.select("depth", "p1", "p2").distinct(), ["depth", "p1", "p2"], "left_anti")
            .select("conv_id", F.col("depth").alias("turns")))


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, turns and text of each maximal conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A null
    role is rendered as unknown and a null text as empty. Repeated rows of a turn are
    turns of their own. An empty table gives an empty result.
    """
    kept = maximal_conversations(turns)
    line = F.concat(F.lit(TURN), F.coalesce("role", F.lit("unknown")), F.lit(ROLE_END), F.coalesce("text", F.lit("")), F.lit(TURN_END))
    rendered = (turns.join(kept, "conv_id", "left_semi")
                .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
                    F.col("turn").isNull(), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text",
                    line.alias("line")))).alias("_lines")))
    return rendered.select("conv_id", F.size("_lines").alias("turns"), F.concat_ws("", F.col("_lines.line")).alias("text"))
