"""Chat formatting after collapsing cumulative snapshots.

Chat logs often store a conversation again after every turn, so that each record is a
prefix of the next.  Only maximal conversations are worth training on.  A rolling hash
over the turns identifies every prefix; conversations whose whole hash is a proper prefix
of another one drop out in an anti-join before the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TURNS_PER_RUN = 1024
_SUMS = ["turns", "high", "low"]


def distinct_turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", "role", "text").distinct()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no prefix of a longer one.

    Takes ``turns(conv_id, turn, role, text)``.  Of equal conversations the
    smallest conv_id stays.  Turn numbers are part of the hash; a null number counts as
    the first turn, and rows with the same number belong together.  A row that comes again counts once.
    Rows without a conv_id are ignored.
    """
    turns = distinct_turns(turns)
    digest = F.xxhash64(F.coalesce("turn", F.lit(-1)).cast("long"), F.coalesce("role", F.lit("")),
                        F.col("text").isNull(), "text")
    # Sums of position-bound hashes do not depend on order, so long conversations add up in parts.
    at = turns.filter("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), F.lit(1).cast("long").alias("turns"),
        F.shiftright(digest, 32).alias("high"), digest.bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"))
    steps = (at.groupBy("conv_id", "turn").agg(*[F.sum(c).alias(c) for c in _SUMS])
             .withColumn("run", F.floor(F.col("turn") / _TURNS_PER_RUN)))
    runs = steps.groupBy("conv_id", "run").agg(*[F.sum(c).alias(c) for c in _SUMS])
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("conv_id", "run", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("_" + c)
                                              for c in _SUMS])
    inside = Window.partitionBy("conv_id", "run").orderBy("turn")
    prefixes = (steps.select("conv_id", "run", *[F.sum(c).over(inside).alias(c) for c in _SUMS])
                .join(offsets, ["conv_id", "run"])
                .select("conv_id", *[(F.col(c) + F.col("_" + c)).alias(c) for c in _SUMS]))
    whole = runs.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in _SUMS])
    totals = whole.select("conv_id", F.col("turns").alias("all_turns"))
    proper = prefixes.join(totals, "conv_id").filter("turns < all_turns").select(*_SUMS).distinct()
    return (whole.groupBy(*_SUMS).agg(F.min("conv_id").alias("conv_id"))
            .join(proper, _SUMS, "left_anti").select("conv_id"))


def render(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``(conv_id, n_turns, text)`` per maximal conversation, its turns in chat markup.

    Markers inside the texts lose their bar, so that no text can open or close a
    turn.  A row that comes again is rendered once.  A null role is rendered as ``user`` and a null text as an empty one.
    """
    def safe(c):
        for marker in (start, end):
            c = F.replace(c, F.lit(marker), F.lit(marker.replace("|", "")))
        return c

    line = F.concat(F.lit(start), safe(F.coalesce("role", F.lit("user"))), F.lit("\n"),
                    safe(F.coalesce("text", F.lit(""))), F.lit(end), F.lit("\n"))
    kept = distinct_turns(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
    ordered = F.sort_array(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), line.alias("line"))))
    return kept.groupBy("conv_id").agg(ordered.alias("lines")).select(
        "conv_id", F.size("lines").cast("long").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
