"""Jobs over de-duplicated boards and unit placement statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autobattle.functions.units import character_name
from autobattle.operators import boards as ops
from autobattle.operators.compositions import frequent_groups
from autobattle.operators.documents import parse_documents
from autobattle.operators.items import boards_with_items, item_stats
from autobattle.schemas import UNITS_WITH_ITEMS, wrapped_document
from autobattle.session import materialize
from autobattle.plans.common import (
    history_unique_boards,
    history_unit_stats,
    landed_unique_boards,
    parsed_match_documents,
)
from autobattle.sources.tables import read_table


def dedup_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One non-empty board per (match_id, placement) from all history lines."""
    return history_unique_boards(spark, tables_dir)


def explode_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unit occurrence on the de-duplicated history boards."""
    return ops.explode_units(history_unique_boards(spark, tables_dir))


def unit_avg_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean placement per (character, rarity, tier) over the history boards."""
    return history_unit_stats(spark, tables_dir)


def sorted_unit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit statistics ordered by character, tier, rarity, with their position."""
    return ops.sorted_unit_stats(history_unit_stats(spark, tables_dir))


def _landed_units(spark: SparkSession, tables_dir: str, carry=()) -> DataFrame:
    return ops.explode_units(landed_unique_boards(spark, tables_dir, carry=carry), keep=list(carry))


def unit_stats_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean placement of each unit per server region."""
    return ops.unit_avg_placement(_landed_units(spark, tables_dir, ("region",)), by=["region"])


def unit_stats_by_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean placement of each unit per game version."""
    return ops.unit_avg_placement(_landed_units(spark, tables_dir, ("game_version",)), by=["game_version"])


def character_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per short character name: occurrences, boards fielding it, mean placement."""
    units = _landed_units(spark, tables_dir)
    return units.groupBy("character").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("match_id", "placement").alias("boards"),
        F.avg("placement").alias("avg_placement"),
        F.avg(F.when(F.col("placement") <= 4, 1.0).otherwise(0.0)).alias("top_four_share"),
    )


def top_units(spark: SparkSession, tables_dir: str, k: int = 10, min_n: int = 30) -> DataFrame:
    """The k units with the best mean placement among those seen at least min_n times.

    The candidate set is the statistics table (bounded by the unit
    vocabulary), so the final ranking runs in one ordered partition.
    """
    stats = ops.unit_avg_placement(_landed_units(spark, tables_dir)).where(F.col("n") >= min_n)
    w = Window.orderBy(F.col("avg_placement").asc(), F.col("n").desc(), "character", "rarity", "tier")
    ranked = stats.select(F.row_number().over(w).alias("rank"), *stats.columns)
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "character", "rarity", "tier", "placement_sum", "n", "avg_placement"
    )


def unit_pick_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of boards of each game set that field each character.

    Boards are counted once, per character and, under a NULL character, per set:
    every unit of a valid document has a name.  The counts are bounded by the
    character vocabulary.
    """
    boards = landed_unique_boards(spark, tables_dir, carry=("set_number",)).where(F.col("set_number").isNotNull())
    characters = F.array_distinct(F.transform("units", lambda u: character_name(u["character_id"])))
    fielded = boards.select("set_number", F.explode(F.array_append(characters, F.lit(None))).alias("character"))
    counts = fielded.groupBy("set_number", "character").agg(F.count(F.lit(1)).alias("boards"))
    of_set = F.max(F.when(F.col("character").isNull(), F.col("boards"))).over(Window.partitionBy("set_number"))
    return counts.withColumn("set_boards", of_set).where(F.col("character").isNotNull()).select(
        "set_number",
        "character",
        "boards",
        "set_boards",
        (F.col("boards") / F.col("set_boards")).alias("pick_rate"),
    )


def unit_top_four_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each unit's occurrences that finished in the top four, and wins."""
    units = _landed_units(spark, tables_dir)
    return units.groupBy("character", "rarity", "tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("placement") <= 4, 1)).alias("top_four"),
        F.count(F.when(F.col("placement") == 1, 1)).alias("wins"),
    ).select(
        "character", "rarity", "tier", "n", "top_four", (F.col("top_four") / F.col("n")).alias("top_four_rate"), "wins"
    )


def placement_histogram_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of placements for each short character name."""
    units = _landed_units(spark, tables_dir)
    counts = units.groupBy("character", "placement").agg(F.count(F.lit(1)).alias("occurrences"))
    total = F.sum("occurrences").over(Window.partitionBy("character"))
    return counts.select("character", "placement", "occurrences", (F.col("occurrences") / total).alias("share"))


def board_size_by_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board size and share of empty boards per placement.

    One board per (match_id, placement) with empty boards kept: a non-empty
    copy of a key wins over an empty one, then the least units list.
    """
    boards = ops.document_boards(parsed_match_documents(spark, tables_dir))
    ranked = boards.select("match_id", "placement", (F.size("units") == 0).alias("empty"), "units")
    best = ranked.groupBy("match_id", "placement").agg(F.min(F.struct("empty", "units")).alias("b"))
    sized = best.select("placement", F.size("b.units").alias("n_units"))
    return sized.groupBy("placement").agg(
        F.count(F.lit(1)).alias("boards"),
        F.avg("n_units").alias("avg_units"),
        F.avg(F.when(F.col("n_units") == 0, 1.0).otherwise(0.0)).alias("empty_share"),
    )


def _board_characters(boards: DataFrame) -> DataFrame:
    """Each board's placement and its distinct short character names, sorted."""
    return boards.select(
        "placement",
        F.array_sort(F.array_distinct(F.transform("units", lambda u: character_name(u["character_id"])))).alias("cs"),
    )


def pair_stats(boards: DataFrame) -> DataFrame:
    """Boards fielding each pair of different characters, and their mean placement.

    Pairs are formed inside a board only (a board fields at most a dozen
    distinct characters), then aggregated per pair with a map-side combine.
    """
    chars = _board_characters(boards)
    pairs = chars.select(
        "placement",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("cs"),
                    lambda a, i: F.transform(
                        F.slice(F.col("cs"), i + 2, F.greatest(F.size("cs") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("character_a"), b.alias("character_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.character_a").alias("character_a"), F.col("pair.character_b").alias("character_b")).agg(
        F.count(F.lit(1)).alias("boards"), F.avg("placement").alias("avg_placement")
    )


def unit_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean placement of boards fielding each pair of different characters."""
    return pair_stats(landed_unique_boards(spark, tables_dir))


def unit_synergy_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better (lower) two characters place together than apart.

    For each pair fielded together: boards and mean placement together,
    each character's mean placement over all boards fielding it, and
    ``lift = together - (alone_a + alone_b) / 2``; a negative lift means the
    pair places better than its parts suggest.  The per-character side is
    bounded by the character vocabulary.
    """
    boards = materialize(landed_unique_boards(spark, tables_dir), "synergy-boards")
    pairs = pair_stats(boards)
    per_char = _board_characters(boards).select("placement", F.explode("cs").alias("character"))
    alone = per_char.groupBy("character").agg(F.avg("placement").alias("alone"))
    a = alone.select(F.col("character").alias("character_a"), F.col("alone").alias("alone_a"))
    b = alone.select(F.col("character").alias("character_b"), F.col("alone").alias("alone_b"))
    joined = pairs.join(a, ["character_a"]).join(b, ["character_b"])
    return joined.select(
        "character_a",
        "character_b",
        "boards",
        F.col("avg_placement").alias("together"),
        "alone_a",
        "alone_b",
        (F.col("avg_placement") - (F.col("alone_a") + F.col("alone_b")) / 2).alias("lift"),
    )


def frequent_compositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group of three or more characters that at least 1% of the boards field together."""
    chars = _board_characters(landed_unique_boards(spark, tables_dir))
    return frequent_groups(materialize(chars.withColumnRenamed("cs", "characters"), "board-characters"))


def unit_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean placement of each character by the item it holds."""
    parsed = parse_documents(read_table(spark, tables_dir, "match_documents"), schema=wrapped_document(UNITS_WITH_ITEMS))
    return item_stats(boards_with_items(parsed))
