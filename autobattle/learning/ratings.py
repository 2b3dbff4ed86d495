"""Player ratings from duels: who outplaced whom, and how strong they were.

Two players of a match who placed differently fought a duel.  A player of strength
``s`` beats one of strength ``t`` with chance ``1 / (1 + exp(t - s))``.  The strengths
maximise the log-likelihood of all duels minus half the sum of their squares,
which has exactly one solution.

Strengths are a table, one row per player, and each pass joins it with the seats of
all matches.  A pass moves every player along the slope of the objective,
scaled by a bound of its curvature; the last few passes are combined so that the
slopes left over cancel as far as they can (Anderson acceleration), for which only
their inner products reach the driver.  The largest slope bounds the error of every
strength, as the penalty alone curves the objective by 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autobattle.session import materialize

# Rating points per unit of strength (400 / ln 10), and the rating of strength 0.
POINTS = 173.7178
MEAN_RATING = 1500.0
# Earlier passes that a step combines.
MEMORY = 8


def match_seats(matches: DataFrame) -> DataFrame:
    """(match_id, player, puuid, placement, duels, wins) per participant with a duel.

    ``player`` is a short digest of the puuid.
    """
    named = F.filter("participants", lambda p: p["puuid"].isNotNull())
    seats = matches.select("match_id", F.transform(named, lambda p: F.struct(p["puuid"].alias("puuid"), p["placement"].alias("placement"))).alias("seats"))

    def duels(seat: Column) -> Column:
        return F.filter("seats", lambda other: (other["puuid"] != seat["puuid"]) & (other["placement"] != seat["placement"]))

    fought = F.transform("seats", lambda seat: F.struct(
        F.unhex(F.md5(seat["puuid"])).alias("player"), seat["puuid"].alias("puuid"), seat["placement"].alias("placement"),
        F.size(duels(seat)).alias("duels"), F.size(F.filter(duels(seat), lambda other: other["placement"] > seat["placement"])).alias("wins"),
    ))
    return seats.select("match_id", F.inline(fought)).where(F.col("duels") > 0)


def _slopes(seats: DataFrame, strengths: DataFrame) -> DataFrame:
    """The slope of the log-likelihood along each player's strength: ``(player, slope)``."""
    placed = seats.join(strengths, "player").groupBy("match_id").agg(F.collect_list(F.struct("player", "placement", "s")).alias("seats"))

    def pull(seat: Column) -> Column:
        """Wins count by how unlikely they were, losses likewise with a minus."""
        def duel(other: Column) -> Column:
            won = F.signum((other["placement"] - seat["placement"]).cast("double"))
            return won / (1 + F.exp(won * (seat["s"] - other["s"])))
        return F.aggregate("seats", F.lit(0.0), lambda total, other: total + duel(other))

    rows = placed.select(F.inline(F.transform("seats", lambda seat: F.struct(seat["player"].alias("player"), pull(seat).alias("slope")))))
    return rows.groupBy("player").agg(F.sum("slope").alias("slope"))


def _shares(sums: list[float]) -> list[float]:
    """How much of each earlier pass to take back, from the products of their turns and the slopes left."""
    gram, towards, values = np.zeros((MEMORY, MEMORY)), np.zeros(MEMORY), iter(sums)
    for i in range(MEMORY):
        gram[i, i:] = gram[i:, i] = [next(values) for _ in range(i, MEMORY)]
        towards[i] = next(values)
    return np.linalg.lstsq(gram, towards, rcond=1e-12)[0].tolist()


def fit_strengths(seats: DataFrame, tolerance: float = 1e-7, passes: int = 500) -> DataFrame:
    """``(player, s)`` with every strength within ``tolerance`` of the exact solution.

    Raises ``RuntimeError`` if that takes more than ``passes`` passes.
    """
    nothing = F.array_repeat(F.lit(0.0), MEMORY)
    # At strength 0 every duel was even.  ``curve`` bounds the curvature along a strength, ``left`` is the slope
    # left over in its terms, and ``moves`` and ``turns`` are the latest changes of ``s`` and ``left``.
    state = seats.groupBy("player").agg((1 + F.sum("duels") / 2).alias("curve"), F.sum(F.col("wins") - F.col("duels") / 2).alias("slope")).select(
        "player", "curve", F.lit(0.0).alias("s"), (F.col("slope") / F.col("curve")).alias("left"), nothing.alias("moves"), nothing.alias("turns")
    )
    turns = [F.get("turns", F.lit(i)) for i in range(MEMORY)]
    products = [F.sum(F.col("curve") * a * b) for i, a in enumerate(turns) for b in [*turns[i:], F.col("left")]]
    shares, best, worst = [0.0] * MEMORY, np.inf, np.inf

    def latest(past: str, new: Column) -> Column:
        return F.concat(F.slice(past, 2, MEMORY - 1), F.array(new))

    for _ in range(passes):
        back = F.zip_with(F.zip_with("moves", "turns", lambda m, t: m + t), F.array(*map(F.lit, shares)), lambda change, share: change * share)
        moved = state.withColumn("to", F.col("s") + F.col("left") - F.aggregate(back, F.lit(0.0), lambda total, x: total + x))
        slopes = _slopes(seats, moved.select("player", F.col("to").alias("s")))
        joined = moved.join(slopes, "player").withColumn("rest", (F.col("slope") - F.col("to")) / F.col("curve"))
        state = materialize(joined.select(
            "player", "curve", F.col("to").alias("s"), F.col("rest").alias("left"),
            latest("moves", F.col("to") - F.col("s")).alias("moves"), latest("turns", F.col("rest") - F.col("left")).alias("turns"),
        ), "player-strengths")
        worst, *sums = state.agg(F.max(F.abs(F.col("left") * F.col("curve"))), *products).first()
        if worst is None or worst <= tolerance:
            return state.select("player", "s")
        if worst > 10 * best:  # the combination went astray: forget it and take a plain step, which always ascends
            shares, best = [0.0] * MEMORY, worst
            state = state.withColumn("moves", nothing).withColumn("turns", nothing)
        else:
            shares, best = _shares(sums), min(best, worst)
    raise RuntimeError(f"player strengths are still {worst} off after {passes} passes")


def rate_players(matches: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """One row per player with a duel: puuid, rating, matches, duels and wins.

    ``matches`` holds each match once, with its participants.
    """
    seats = materialize(match_seats(matches), "match-seats")
    totals = seats.groupBy("player").agg(
        F.first("puuid").alias("puuid"), F.countDistinct("match_id").alias("matches"), F.sum("duels").alias("duels"), F.sum("wins").alias("wins")
    )
    strengths = fit_strengths(seats.select("match_id", "player", "placement", "duels", "wins"), tolerance)
    return totals.join(strengths, "player").select("puuid", (MEAN_RATING + POINTS * F.col("s")).alias("rating"), "matches", "duels", "wins")
