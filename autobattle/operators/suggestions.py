"""Which unit to add to a board next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autobattle.functions.weights import DEFAULT_WEIGHTS, Weights


def _weighted_sums(weights: Weights) -> list[Column]:
    """The two sums of the weighted mean, over rows of matched statistics."""
    weight = weights.effective_weight(F.col("rarity"), F.col("tier"))
    return [F.sum(F.col("avg_placement") * weight).alias("num"), F.sum(weight).alias("den")]


def suggest_units(
    slots: DataFrame, stats: DataFrame, candidates: DataFrame, count: int = 3, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """The ``count`` additions per board that give the best predicted placement.

    ``slots`` has board_id, character and tier, with a NULL character for lines that
    are no slot; ``candidates`` has the (character, tier) pairs to try.  Columns:
    board_id, rank, character, tier, current_placement and new_placement
    (rounded to six decimals; ties by character, then tier).

    A prediction is the ratio of two sums over a board's slots, so an addition is
    scored from the board's sums and the candidate's own.  The candidates, bounded
    by the unit vocabulary, travel as one constant, and only the best
    ones of a board are ever put out.
    """
    tried = candidates.join(stats, ["character", "tier"]).groupBy("character", "tier").agg(*_weighted_sums(weights))
    units: Sequence = sorted(tuple(r) for r in tried.select("character", "tier", F.coalesce("num", F.lit(0.0)), F.coalesce("den", F.lit(0.0))).collect())
    names = ("character", "tier", "num", "den")
    options = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, unit)]) for unit in units])
    if not units:
        options = F.array().cast("array<struct<character:string,tier:int,num:double,den:double>>")

    matched = slots.join(stats.select("character", "tier", "rarity", "avg_placement"), ["character", "tier"], "left")
    boards = matched.groupBy("board_id").agg(F.collect_set("character").alias("fielded"), *_weighted_sums(weights))
    num, den = F.coalesce("num", F.lit(0.0)), F.coalesce("den", F.lit(0.0))
    open_options = F.filter(options, lambda o: ~F.array_contains("fielded", o["character"]) & (den + o["den"] != 0))
    scored = F.transform(open_options, lambda o: F.struct(
        F.round((num + o["num"]) / (den + o["den"]), 6).alias("new_placement"), o["character"].alias("character"), o["tier"].alias("tier")
    ))
    best = boards.select(
        "board_id",
        F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("current_placement"),
        F.posexplode(F.slice(F.array_sort(scored), 1, count)).alias("place", "best"),
    )
    return best.select("board_id", (F.col("place") + 1).alias("rank"), "best.character", "best.tier", "current_placement", "best.new_placement")
