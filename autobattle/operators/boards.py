"""Boards, their de-duplication and per-unit placement statistics.

A match recurs in the history of every crawled player who played it and in
every crawl that listed it, so the same board arrives many times.  Boards are
keyed by ``(match_id, placement)``; among copies of a key the least units list
wins (element-wise by character_id in code-point order, rarity, tier, a
proper prefix first), which is deterministic under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autobattle.functions.units import character_name
from autobattle.operators.documents import boards_of, valid_documents

BOARD_KEY = ("match_id", "placement")


def document_boards(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per participant board of every valid parsed document.

    Columns: ``keep`` columns, ``match_id``, ``placement``, ``units``.
    Empty boards are kept.
    """
    docs = valid_documents(parsed).select(
        *keep, F.col("doc.match_id").alias("match_id"), boards_of(F.col("doc.participants")).alias("boards")
    )
    return docs.select(*keep, "match_id", F.inline("boards"))


def drop_empty_boards(boards: DataFrame) -> DataFrame:
    """Remove boards without units; done before de-duplication so an empty
    copy of a key can never win over a non-empty one."""
    return boards.where(F.size("units") > 0)


def least_board_per_key(boards: DataFrame, keys: Sequence[str] = BOARD_KEY, carry: Sequence[str] = ()) -> DataFrame:
    """One board per key, keeping the least units list.

    ``carry`` columns are taken from the winning copy (ties between identical
    units lists take the least carried values).  The aggregate combines
    partially on the map side, so a key repeated across many files collapses
    before the shuffle.
    """
    if not carry:
        return boards.groupBy(*keys).agg(F.min("units").alias("units"))
    packed = F.struct(F.col("units").alias("units"), *[F.col(c) for c in carry])
    return boards.groupBy(*keys).agg(F.min(packed).alias("_best")).select(
        *keys, "_best.units", *[f"_best.{c}" for c in carry]
    )


def dedup_boards(boards: DataFrame) -> DataFrame:
    """Drop empty boards, then keep one board per (match_id, placement)."""
    best = least_board_per_key(drop_empty_boards(boards))
    return best.select("match_id", "placement", "units", F.size("units").alias("n_units"))


def explode_units(boards: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per unit occurrence with its board's placement.

    A unit fielded twice on a board gives two rows.  ``character`` is the
    short name (second ``_`` token of the id).
    """
    rows = boards.select(*keep, "match_id", "placement", F.inline("units"))
    return rows.select(
        *keep,
        "match_id",
        "placement",
        character_name(F.col("character_id")).alias("character"),
        "rarity",
        "tier",
    )


def unit_avg_placement(unit_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean placement per ``by`` + (character, rarity, tier), with 64-bit sums."""
    return (
        unit_rows.groupBy(*by, "character", "rarity", "tier")
        .agg(
            F.sum(F.col("placement").cast("bigint")).alias("placement_sum"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            *by,
            "character",
            "rarity",
            "tier",
            "placement_sum",
            "n",
            (F.col("placement_sum") / F.col("n")).alias("avg_placement"),
        )
    )


def sorted_unit_stats(stats: DataFrame) -> DataFrame:
    """Statistics ordered by character (code points), tier, then rarity.

    ``ord`` is the 1-based position.  The statistics table is bounded by the
    unit vocabulary (characters x rarities x tiers), so numbering it in one
    ordered partition is cheap whatever the size of the history.
    """
    order = ["character", "tier", "rarity"]
    w = Window.orderBy(*order)
    return stats.select(F.row_number().over(w).cast("bigint").alias("ord"), *stats.columns).orderBy("ord")
