"""Placements predicted from unit strengths instead of average placements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.operators.prediction import board_slots

BEST_PLACE, WORST_PLACE = 1.0, 8.0


def board_strengths(slots: DataFrame, strengths: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key`` and ``strength``: the sum over a board's slots, NULL if none is of a known unit."""
    known = strengths.select("character", "tier", "strength")
    return slots.join(known, ["character", "tier"], "left").groupBy(*key).agg(F.sum("strength").alias("strength"))


def strength_to_placement(boards: DataFrame, strengths: DataFrame) -> tuple[float, float]:
    """The least-squares line of past placements over board strengths: intercept and slope."""
    key = ["match_id", "placement"]
    past = board_strengths(board_slots(boards, key), strengths, key)
    slope, mean_strength, mean_placement = past.agg(
        F.regr_slope("placement", "strength"), F.avg("strength"), F.avg("placement")
    ).first()
    slope = slope or 0.0  # no slope can be told from boards of equal strength
    return (mean_placement or 0.0) - slope * (mean_strength or 0.0), slope


def predict_from_strengths(slots: DataFrame, strengths: DataFrame, line: tuple[float, float], key: Sequence[str]) -> DataFrame:
    """``key`` and ``strength_prediction``: the placement that the line gives, kept between first and last place."""
    intercept, slope = line
    placement = F.least(F.lit(WORST_PLACE), F.greatest(F.lit(BEST_PLACE), F.lit(intercept) + F.lit(slope) * F.col("strength")))
    return board_strengths(slots, strengths, key).select(*key, F.when(F.col("strength").isNotNull(), placement).alias("strength_prediction"))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of both predictions, over boards with a placement and both predictions."""
    judged = predictions.where(F.col("placement").isNotNull() & F.col("average_prediction").isNotNull() & F.col("strength_prediction").isNotNull())
    return judged.agg(
        F.count(F.lit(1)).alias("boards"),
        F.avg(F.abs(F.col("average_prediction") - F.col("placement"))).alias("average_error"),
        F.avg(F.abs(F.col("strength_prediction") - F.col("placement"))).alias("strength_error"),
    )
