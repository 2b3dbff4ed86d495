"""Search the predictor's weights to minimise its error on past boards.

The effective weight of a matched statistic is ``rarity_weight[r] *
tier_weight[t]`` (the rarity weight and rarity factor only ever appear as a
product).  Each past board's matched rows are first reduced to one row with the
sum of averages and the count per rarity and tier.

A board's prediction is ``sum(w * sum_avg) / sum(w * count)`` over its rarities
and tiers.  A search step reads these rows once and scores every move of a
single weight as it goes: only the error and the number of predictable boards
per move leave a task.  The greedy search keeps the best move until none lowers
the error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.functions.weights import DEFAULT_WEIGHTS
from autobattle.operators.prediction import board_slots
from autobattle.session import materialize

# Multipliers tried for every weight at each step (a zero weight is set to
# the multiplier itself).
CANDIDATE_SCALES = (0.0, 0.5, 0.8, 1.25, 2.0)
RARITIES = 8
TIERS = 4


def matched_sums(boards: DataFrame, stats: DataFrame) -> DataFrame:
    """Per (board, rarity, tier): sum of matched averages and their count."""
    key = ["match_id", "placement"]
    slots = board_slots(boards, key)
    s = stats.select("character", "tier", "rarity", "avg_placement")
    joined = slots.join(s, ["character", "tier"], "inner")
    return joined.groupBy(*key, "rarity", "tier").agg(
        F.sum("avg_placement").alias("sum_avg"), F.count(F.lit(1)).alias("cnt")
    )


def board_rows(sums: DataFrame) -> DataFrame:
    """One row per board: its placement and, for each rarity and tier that has a weight, ``(at, sum_avg, cnt)``."""
    weighed = sums.where(F.col("rarity").between(0, RARITIES - 1) & F.col("tier").between(0, TIERS - 1))
    cell = F.struct((F.col("rarity") * TIERS + F.col("tier")).cast("int").alias("at"), "sum_avg", F.col("cnt").cast("double").alias("cnt"))
    return weighed.groupBy("match_id", "placement").agg(F.collect_list(cell).alias("cells")).select("placement", "cells")


def _moves(rarity_w: list[float], tier_w: list[float]) -> list[tuple[str, int, float]]:
    moves = []
    for kind, values in (("r", rarity_w), ("t", tier_w)):
        for idx, v in enumerate(values):
            for scale in CANDIDATE_SCALES:
                moves.append((kind, idx, v * scale if v else scale))
    return moves


def score_moves(boards: DataFrame, rarity_w, tier_w, moves) -> dict[int, tuple[float, int]]:
    """(mae, predictable boards) per move id; id -1 is the current weights."""
    tried = []
    for kind, idx, new in [*moves, ("r", 0, rarity_w[0])]:
        changed = {"r": list(rarity_w), "t": list(tier_w)}
        changed[kind][idx] = new
        tried.append(np.outer(changed["r"], changed["t"]).reshape(-1))
    weights = np.array(tried).T
    ids = np.append(np.arange(len(moves)), -1)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error, known = np.zeros(len(ids)), np.zeros(len(ids), np.int64)
        for batch in batches:
            cells, n = batch["cells"].flatten(), batch.num_rows
            place = np.repeat(np.arange(n), batch["cells"].value_lengths()), cells.field("at").to_numpy()
            sums, counts = np.zeros((2, n, len(weights)))
            sums[place], counts[place] = cells.field("sum_avg").to_numpy(), cells.field("cnt").to_numpy()
            above, below = sums @ weights, counts @ weights
            ok = below != 0
            off = np.abs(above / np.where(ok, below, 1) - batch["placement"].to_numpy()[:, None])
            error += np.where(ok, off, 0).sum(axis=0)
            known += ok.sum(axis=0)
        yield pa.record_batch([pa.array(ids), pa.array(error), pa.array(known)], names=["id", "error", "k"])

    scored = boards.mapInArrow(errors, "id long, error double, k long").groupBy("id").agg(F.sum("error").alias("error"), F.sum("k").alias("k"))
    found = {r.id: (r.error / r.k if r.k else None, r.k) for r in scored.collect()}
    return {i: found.get(i, (None, 0)) for i in ids.tolist()}


def tune_weights(boards: DataFrame, stats: DataFrame, least_gain: float = 1e-4) -> DataFrame:
    """Greedy search over 8 rarity weights and 4 tier weights.

    Each step scores all moves of a single weight and takes the best, until none
    lowers the error by ``least_gain``.

    A move must keep at least as many boards predictable as the defaults, so
    the search cannot win by switching hard boards off.  Returns one row per
    weight: parameter, index, value_default, value_tuned, and the mean
    absolute error before and after.
    """
    scored = materialize(board_rows(matched_sums(boards, stats)), "matched-sums")
    d = DEFAULT_WEIGHTS
    default_r = [a * b for a, b in zip(d.rarity_weights, d.rarity_factors)]
    rarity, tier = list(default_r), list(d.tier_factors)
    base_mae = best_mae = base_k = None
    while True:
        moves = _moves(rarity, tier)
        scores = score_moves(scored, rarity, tier, moves)
        if base_mae is None:
            base_mae, base_k = scores[-1]
            best_mae = base_mae
        best, least = None, None if best_mae is None else best_mae - least_gain
        for i, (kind, idx, new) in enumerate(moves):
            mae, k = scores[i]
            if mae is not None and least is not None and k >= base_k and mae < least:
                least, best = mae, (kind, idx, new)
        if best is None:
            break
        best_mae = least
        kind, idx, new = best
        (rarity if kind == "r" else tier)[idx] = new
    spark = boards.sparkSession
    rows = [("rarity_weight", i, float(default_r[i]), float(rarity[i]), base_mae, best_mae) for i in range(RARITIES)]
    rows += [("tier_weight", j, float(d.tier_factors[j]), float(tier[j]), base_mae, best_mae) for j in range(TIERS)]
    return spark.createDataFrame(
        rows,
        "parameter string, index int, value_default double, value_tuned double, mae_default double, mae_tuned double",
    )
