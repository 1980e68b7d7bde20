"""Preference formatting: one prompt and two masked completions per pair of conversations.

Written in DataFrame functions only, so all of it runs inside Spark's own
operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_FIELDS = "array<struct<turn:bigint,role:string,text:string>>"


def conversation_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its turns in order, as an array.

    ``turns`` has conv_id, turn, role and text. Null roles and texts count as
    empty; rows repeated exactly count once; turns with equal numbers are
    ordered by role and text; rows without a conversation id take no part.
    """
    slim = turns.where(F.col(key).isNotNull()).select(
        key, F.struct(F.col("turn").cast("long").alias("turn"),
                      F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text")).alias("said")).distinct()
    return slim.groupBy(key).agg(F.sort_array(F.collect_list("said")).alias("turns"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n"))), "")


def _segments(turns: Column) -> Column:
    """Each turn's rendered text with its mask: 1 where an assistant speaks."""
    return F.transform(turns, lambda t: F.struct(
        F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")).alias("text"),
        (t["role"] == "assistant").cast("int").alias("mask")))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format pairs of conversations for preference training.

    ``pairs`` has pair_id and the arrays of turns ``chosen`` and ``rejected``.
    The longest run of leading turns equal in role and text is the prompt,
    rendered once; what follows on either side is its completion, in segments
    with mask 1 for the words to learn from (assistant turns) and 0 for the
    others. A null conversation counts as one without turns. Equal
    conversations give two empty completions. Other columns are dropped.
    """
    none = F.array().cast(TURN_FIELDS)
    sides = pairs.select("pair_id", F.coalesce("chosen", none).alias("chosen"),
                         F.coalesce("rejected", none).alias("rejected"))
    said = lambda t: F.struct(t["role"], t["text"])
    # Position of the first turn that differs; arrays of other lengths pad with null.
    differs = F.zip_with(F.transform("chosen", said), F.transform("rejected", said),
                         lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, True)
    shared = F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))
    return (
        sides.withColumn("n_shared", shared)
        .select("pair_id", F.col("n_shared").alias("n_prompt_turns"),
                _render(F.slice("chosen", F.lit(1), F.col("n_shared"))).alias("prompt"),
                _segments(rest("chosen")).alias("chosen"),
                _segments(rest("rejected")).alias("rejected")))
