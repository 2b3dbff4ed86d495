"""Approximate aggregates and sampling over boards and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autobattle.operators import boards as board_ops
from autobattle.operators.documents import valid_documents
from autobattle.plans.common import history_unique_boards, landed_unique_boards, parsed_match_documents


def approx_distinct_players(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per region (HyperLogLog++), exact match count."""
    docs = valid_documents(parsed_match_documents(spark, tables_dir))
    rows = docs.select(
        "region",
        F.col("doc.match_id").alias("match_id"),
        F.explode(F.transform("doc.participants", lambda p: p["puuid"])).alias("puuid"),
    )
    players = rows.where(F.col("puuid").isNotNull()).groupBy("region").agg(
        F.approx_count_distinct("puuid", rsd).alias("players_estimate")
    )
    matches = docs.groupBy("region").agg(F.countDistinct("doc.match_id").alias("matches"))
    return players.join(matches, ["region"], "inner").select(
        "region", F.col("players_estimate").cast("bigint"), "matches"
    )


def approx_unit_median_placement(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median placement per unit (rank error at most n / accuracy)."""
    units = board_ops.explode_units(history_unique_boards(spark, tables_dir))
    return units.groupBy("character", "rarity", "tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("placement", 0.5, accuracy).cast("int").alias("median_placement"),
    )


def approx_top_units(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most fielded characters and their occurrence counts.

    Counting per character is a vocabulary-bounded aggregate: each task
    combines its rows into one partial count per character before the
    shuffle, so this is as cheap as a sketch and its estimates are exact.
    """
    units = board_ops.explode_units(landed_unique_boards(spark, tables_dir))
    counts = units.groupBy("character").agg(F.count(F.lit(1)).alias("count_estimate"))
    w = Window.orderBy(F.col("count_estimate").desc(), F.col("character").asc())
    ranked = counts.select(F.row_number().over(w).cast("int").alias("rank"), "character", "count_estimate")
    return ranked.where(F.col("rank") <= k)


def bernoulli_keep(key: list[Column], fraction: float, seed: int) -> Column:
    """Keep a row with probability ``fraction``, decided by a hash of its key.

    The decision depends only on the key and the seed, so the same seed and
    input give the same rows under any partitioning.
    """
    h = F.xxhash64(*key, F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def sample_boards(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the de-duplicated boards."""
    boards = history_unique_boards(spark, tables_dir)
    return boards.where(bernoulli_keep([F.col("match_id"), F.col("placement")], fraction, seed))
