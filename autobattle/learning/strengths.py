"""Latent unit strengths from match results (Plackett-Luce ranking model).

A board's strength is the sum of its units' strengths ``s = sum(theta_u)``
(a unit is a short character name and tier; a unit fielded twice counts
twice).  The finishing order of a match is modelled as a sequence of choices:
first place is drawn among all boards with probability proportional to
``exp(s)``, second among the rest, and so on.  Newton's method maximises the
log-likelihood, with an L2 penalty, until its slope vanishes.

Each match is stored as one row of unit numbers.  A step reads these rows once, and
only the sums of slopes and curvatures leave a task.  Their number is bounded by the
unit vocabulary (characters x tiers), not by the number of matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.functions.units import character_name
from autobattle.session import materialize

# Numbers held at once for a batch of matches.
CELLS = 4_000_000


def match_rows(boards: DataFrame) -> DataFrame:
    """Each match's units from the first board to the last, and beside each the place of its board.

    Columns: ``size`` (boards), ``units`` and ``board``.
    """
    units = F.transform("units", lambda u: F.struct(character_name(u["character_id"]).alias("character"), u["tier"].alias("tier")))
    placed = boards.select("match_id", F.struct("placement", units.alias("units")).alias("board"))
    ordered = placed.groupBy("match_id").agg(F.array_sort(F.collect_list("board"))["units"].alias("boards"))
    places = F.transform("boards", lambda units, place: F.array_repeat(place, F.size(units)))
    return ordered.select(F.size("boards").alias("size"), F.flatten("boards").alias("units"), F.flatten(places).alias("board"))


def _numbered(matches: DataFrame, number: dict[tuple[str, int], int]) -> DataFrame:
    """The matches with numbers in place of units."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(units=[[number[u["character"], u["tier"]] for u in units] for units in batch["units"]])

    return matches.mapInPandas(look_up, "size int, units array<int>, board array<int>")


def ranking_slopes(fielded: np.ndarray, sizes: np.ndarray, strengths: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the matches' orders, its gradient and its negative Hessian.

    ``fielded[match, place, unit]`` counts a board's units; places from ``sizes[match]`` on are empty.
    """
    present = np.arange(fielded.shape[1]) < sizes[:, None]
    scores = np.where(present, fielded @ strengths, -np.inf)
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    left = np.cumsum(odds[:, ::-1], axis=1)[:, ::-1]
    # chances[match, k, j]: that the board in place j takes place k, among those left.
    chances = np.triu(odds[:, None, :] / np.where(present, left, 1)[:, :, None]) * present[:, :, None]
    taken = chances.sum(axis=1)
    spread = -np.einsum("mki,mkj->mij", chances, chances)
    places = np.arange(fielded.shape[1])
    spread[:, places, places] += taken
    likelihood = np.log(odds[present] / left[present]).sum()
    gradient = np.einsum("mj,mju->u", present - taken, fielded)
    units = fielded.shape[2]
    return likelihood, gradient, fielded.reshape(-1, units).T @ (spread @ fielded).reshape(-1, units)


def _step_sums(matches: DataFrame, strengths: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """:func:`ranking_slopes` over all matches."""
    n = len(strengths)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n + 2, n))  # the curvatures, then the slopes, then the likelihood
        for whole in batches:
            most = int(whole["size"].max()) if len(whole) else 1
            rows = max(1, CELLS // (most * n))
            for at in range(0, len(whole), rows):
                batch = whole.iloc[at : at + rows]
                fielded = np.zeros((len(batch), most, n))
                match = np.repeat(np.arange(len(batch)), batch["units"].map(len))
                np.add.at(fielded, (match, np.concatenate(batch["board"].to_numpy()).astype(int), np.concatenate(batch["units"].to_numpy()).astype(int)), 1)
                likelihood, gradient, curvature = ranking_slopes(fielded, batch["size"].to_numpy(), strengths)
                total[:n] += curvature
                total[n] += gradient
                total[n + 1, 0] += likelihood
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    total = np.zeros((n + 2, n))
    for r in matches.mapInPandas(sums, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toLocalIterator():
        total[r["i"], r["j"]] = r["value"]
    return total[n + 1, 0], total[n], total[:n]


def fit_unit_strengths(boards: DataFrame, iterations: int = 50, l2: float = 1.0, tolerance: float = 1e-6) -> DataFrame:
    """Fit ``theta`` per (character, tier); returns character, tier, strength, n.

    ``boards`` needs match_id, placement and units; boards without units take part
    in the ranking with strength 0.  The L2 penalty shrinks rarely seen units
    towards zero instead of letting one lucky board decide them.  As the penalty
    curves the objective by ``l2`` at least, strengths are within
    ``slope / l2`` of the maximum; steps end once the slope's length is below
    ``tolerance``, or after ``iterations`` passes.
    """
    spark = boards.sparkSession
    matches = materialize(match_rows(boards), "match-boards")
    fielded = matches.select(F.explode("units").alias("u")).groupBy("u.character", "u.tier").count()
    units = sorted((r["character"], r["tier"], r["count"]) for r in fielded.collect())  # one row per unit of the vocabulary
    schema = "character string, tier int, strength double, n long"
    if not units:
        return spark.createDataFrame([], schema)
    numbered = materialize(_numbered(matches, {(c, t): i for i, (c, t, _) in enumerate(units)}), "match-units")
    strengths, best, step = np.zeros(len(units)), -np.inf, np.zeros(len(units))
    for _ in range(iterations):
        likelihood, gradient, curvature = _step_sums(numbered, strengths)
        value = likelihood - l2 * (strengths**2).sum() / 2
        slope = gradient - l2 * strengths
        if np.linalg.norm(slope) <= tolerance:
            break
        if value < best:  # too far: halve the last step
            step = step / 2
            strengths = strengths - step
            continue
        best = value
        step = np.linalg.solve(curvature + l2 * np.eye(len(units)), slope)
        strengths = strengths + step
    return spark.createDataFrame([(c, t, float(s), n) for (c, t, n), s in zip(units, strengths)], schema)
