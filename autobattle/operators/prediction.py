"""The placement predictor: a weighted mean of matched unit averages.

A board is a bag of ``(character, tier)`` slots.  Each slot matches every
statistic of the same character and tier, whatever its rarity, and repeated
slots count repeatedly.  The prediction is
``sum(avg_placement * w) / sum(w)`` over matched rows with a weight, where
``w`` is the effective weight of the statistic's rarity and tier.

The statistics side is bounded by the unit vocabulary, so adaptive execution
turns its join into a broadcast once the aggregated size is known; slots,
which grow with the number of boards, are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.functions.units import character_name
from autobattle.functions.weights import DEFAULT_WEIGHTS, Weights


def unit_effective_weights(stats: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Attach weight, factors, effective weight and weighted placement to statistics."""
    w = weights.weight(F.col("rarity"))
    rf = weights.rarity_factor(F.col("rarity"))
    tf = weights.tier_factor(F.col("tier"))
    return stats.select(
        "character",
        "rarity",
        "tier",
        "avg_placement",
        w.alias("weight"),
        rf.alias("rarity_factor"),
        tf.alias("tier_factor"),
    ).select(
        "*",
        (F.col("weight") * F.col("rarity_factor") * F.col("tier_factor")).alias("effective_weight"),
    ).select(
        "*",
        (F.col("avg_placement") * F.col("effective_weight")).alias("weighted_placement"),
    )


def join_board_stats(slots: DataFrame, stats: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Every (slot, statistic) pair of equal character and tier, with the rarity weight.

    Slots need ``board_id``, ``line_no``, ``character`` and ``tier``.
    """
    s = stats.select("character", "tier", "rarity", "avg_placement")
    return slots.join(s, ["character", "tier"], "inner").select(
        "board_id",
        "line_no",
        "character",
        "tier",
        "rarity",
        "avg_placement",
        weights.weight(F.col("rarity")).alias("weight"),
    )


def predict_boards(
    slots: DataFrame,
    stats: DataFrame,
    board_key: Sequence[str] = ("board_id",),
    weights: Weights = DEFAULT_WEIGHTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Predict the placement of every board that has at least one slot row.

    ``slots`` holds ``board_key`` columns plus ``character`` and ``tier``;
    rows with a NULL character (lines that are not slots) still give their
    board a row.  ``by`` names key columns that the statistics have too: a board
    then matches only statistics of its own group.  Output: ``board_key``,
    ``matched_rows``, ``predicted_placement`` (NULL when nothing with a weight
    matched or the weights sum to zero).
    """
    key = list(board_key)
    s = stats.select(*by, "character", "tier", "rarity", "avg_placement")
    joined = slots.select(*key, "character", "tier").join(s, [*by, "character", "tier"], "left")
    ew = weights.effective_weight(F.col("rarity"), F.col("tier"))
    per_board = joined.groupBy(*key).agg(
        F.count("rarity").alias("matched_rows"),
        F.sum(F.col("avg_placement") * ew).alias("_num"),
        F.sum(ew).alias("_den"),
    )
    return per_board.select(
        *key,
        F.col("matched_rows").cast("bigint").alias("matched_rows"),
        F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("predicted_placement"),
    )


def board_slots(boards: DataFrame, key: Sequence[str] = ("match_id", "placement")) -> DataFrame:
    """A past board's units as slots: (short name, tier), one per unit."""
    return boards.select(*key, F.inline("units")).select(
        *key, character_name(F.col("character_id")).alias("character"), "tier"
    )
