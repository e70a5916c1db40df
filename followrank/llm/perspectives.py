"""Conversations rendered once from the view of every participant.

In a participant's rendering its own turns are those of the assistant, which the
model learns, and everybody else is a named user.  A rendering is a sequence of
segments, one per turn, with their place in the whole string, so that a
conversation of any length stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followrank.llm.spread import with_group_facts

#: Speaker of instructions, who is no participant.
SYSTEM = "system"
#: Turns whose lengths are summed in one step.
TURNS_PER_BLOCK = 1_000


def unmarked(text: Column) -> Column:
    """``text`` with a blank in every ``<|``, so that nothing in it can pass for the border of a turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def segment(head: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), head, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def rotate_perspectives(conversations: DataFrame, speaker: str = "role") -> DataFrame:
    """One row per turn and participant of its conversation, from ``conv_id, turn, text`` and the ``speaker`` column.

    Returns ``conv_id, perspective, turn, segment, start, mask_from, mask_to``:
    ``start`` is the character at which the segment begins in the whole rendering,
    and the characters from ``mask_from`` to ``mask_to`` of the rendering are learned
    (both null in the turns of others).  Null texts count as empty and a null speaker as
    "unknown".  Turns with equal numbers, repeated ones too, follow by speaker and
    text; turns without a number come first.  Conversations that only the system
    speaks in have no participants and give no rows.  The markers of turns are broken up where
    texts or speakers contain them.
    """
    turns = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        # A name stays on its line.
        F.coalesce(F.translate(unmarked(F.col(speaker).cast("string")), "\r\n", "  "), F.lit("unknown")).alias("speaker"),
        F.coalesce(unmarked(F.col("text").cast("string")), F.lit("")).alias("text"),
    )
    voices = F.collect_set(F.when(F.col("speaker") != SYSTEM, F.col("speaker")))
    heard = with_group_facts(
        turns.withColumn("_row", F.struct("turn", "text")), ["conv_id"], "_row",
        {"own": voices}, {"voices": F.array_distinct(F.flatten(F.collect_list("own")))},
    ).drop("_row")
    mine = F.col("speaker") == F.col("perspective")
    head = F.when(mine, F.lit("assistant")).when(F.col("speaker") == SYSTEM, F.lit(SYSTEM)).otherwise(
        F.concat(F.lit("user name="), F.col("speaker"))
    )
    rendered = heard.select("conv_id", F.explode("voices").alias("perspective"), "turn", "speaker", "text").select(
        "*", segment(head, F.col("text")).alias("segment"), F.when(mine, F.length(head) + 13).alias("skip"),
        F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block"),
    )
    # Starts are running sums, first over blocks of turns, then within each block.
    view = ["conv_id", "perspective"]
    blocks = rendered.groupBy(*view, "block").agg(F.sum(F.length("segment")).alias("size"))
    earlier = Window.partitionBy(*view).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select(*(F.col(c).alias(f"_{c}") for c in (*view, "block")), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    same = [rendered[c].eqNullSafe(begins[f"_{c}"]) for c in (*view, "block")]
    within = Window.partitionBy(*view, "block").orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.join(begins, same).withColumn(
        "start", F.col("begin") + F.coalesce(F.sum(F.length("segment")).over(within), F.lit(0))
    )
    return placed.select(
        "conv_id", "perspective", "turn", "segment", "start",
        (F.col("start") + F.col("skip")).alias("mask_from"),
        F.when(F.col("skip").isNotNull(), F.col("start") + F.length("segment") - 1).alias("mask_to"),
    )
