"""Collapse of logged conversation snapshots, and chat formatting.

A chat log often holds a conversation once per turn, each snapshot a prefix
of the next.  Turn-prefix hashes find the snapshots that another conversation
continues; only the longest ones are rendered.  All work is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that no other conversation continues.

    ``turns`` has conv_id, turn, role and text.  A conversation is dropped if
    its turns (numbers, roles and texts) are the first turns of another, and
    of equal conversations the one with the smallest id stays.  Repeated rows
    count once; rows without a conv_id or turn are left out; a null role or
    text equals only another null.

    The hash of a prefix is the exclusive-or of its turns' hashes, each with
    its turn number.  It is built from sums over parts of PART_TURNS turns,
    so no window holds more than one part of a long conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL AND turn IS NOT NULL").distinct()
    part = F.floor(F.col("turn") / PART_TURNS)
    hashed = turns.select("conv_id", "turn", part.alias("part"), F.xxhash64("turn", "role", "text", F.isnull("text")).alias("a"),
                          F.xxhash64("text", "role", "turn", F.isnull("role")).alias("b"))
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("turn").alias("last"))
    earlier = "OVER (PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    parts = parts.selectExpr(
        "conv_id", "part", f"coalesce(bit_xor(a) {earlier}, 0) AS before_a", f"coalesce(bit_xor(b) {earlier}, 0) AS before_b",
        "max(last) OVER (PARTITION BY conv_id) AS last",
    )
    inside = "OVER (PARTITION BY conv_id, part ORDER BY turn)"
    own = hashed.selectExpr("conv_id", "part", "turn", f"bit_xor(a) {inside} AS a", f"bit_xor(b) {inside} AS b")
    prefixes = own.join(parts, ["conv_id", "part"]).selectExpr(
        "conv_id", "a ^ before_a AS a", "b ^ before_b AS b", "turn = last AS whole"
    )
    whole = prefixes.where("whole").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("NOT whole").select("a", "b").distinct()
    longest = whole.join(continued, ["a", "b"], "left_anti").select("conv_id")
    return turns.join(longest, "conv_id", "left_semi")


def render_chat(turns: DataFrame) -> DataFrame:
    """Chat-formatted text of each conversation, in parts of PART_TURNS turns.

    Each turn is its role in marks, its text and an end mark.  Columns:
    conv_id, part (from 0 for the first turns), n_turns and text; the parts of
    a conversation in order are its whole text.  A null role is ``unknown``, a
    null text is empty.
    """
    message = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    told = turns.select("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"), F.struct("turn", message.alias("message")).alias("told"))
    parts = told.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("told")).alias("told"))
    text = F.array_join(F.transform("told", lambda turn: turn["message"]), "")
    return parts.select("conv_id", "part", F.size("told").cast("long").alias("n_turns"), text.alias("text"))
