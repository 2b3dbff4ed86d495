"""Shared first steps of the jobs: read a landed table, parse, de-duplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.operators.boards import (
    dedup_boards,
    document_boards,
    drop_empty_boards,
    explode_units,
    least_board_per_key,
    unit_avg_placement,
)
from autobattle.operators.documents import parse_documents, valid_documents
from autobattle.sources.tables import read_table


def parsed_history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, tables_dir, "history_lines"))


def parsed_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, tables_dir, "match_documents"))


def history_unique_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty boards of valid history lines, one per (match_id, placement)."""
    return dedup_boards(document_boards(parsed_history_lines(spark, tables_dir)))


def history_unit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-unit placement statistics over the de-duplicated history boards."""
    return unit_avg_placement(explode_units(history_unique_boards(spark, tables_dir)))


def landed_unique_boards(spark: SparkSession, tables_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """Non-empty boards of valid landed documents, one per (match_id, placement).

    ``carry`` names document fields (``region``, ``game_version``,
    ``game_datetime``, ``set_number``) taken from the winning copy.
    """
    parsed = parsed_match_documents(spark, tables_dir)
    fields = {
        "region": "region",
        "game_version": "doc.game_version",
        "game_datetime": "doc.game_datetime",
        "set_number": "doc.set_number",
    }
    with_fields = parsed.selectExpr("*", *[f"{fields[c]} AS {c}" for c in carry if c != "region"])
    boards = drop_empty_boards(document_boards(with_fields, keep=list(carry)))
    best = least_board_per_key(boards, carry=list(carry))
    return best


def landed_unit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_avg_placement(explode_units(landed_unique_boards(spark, tables_dir)))


def distinct_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (match_id, puuid) participant of valid landed documents once.

    When a match was landed more than once, the latest landing wins.
    Columns: match_id, puuid, fetched_at, region, game_datetime, placement,
    level, augments, n_units, units.
    """
    docs = valid_documents(parsed_match_documents(spark, tables_dir))
    rows = docs.select(
        "fetched_at",
        "region",
        F.col("doc.match_id").alias("match_id"),
        F.col("doc.game_datetime").alias("game_datetime"),
        F.explode("doc.participants").alias("p"),
    ).select(
        "match_id",
        F.col("p.puuid").alias("puuid"),
        F.struct(
            "fetched_at",
            "region",
            "game_datetime",
            F.col("p.placement").alias("placement"),
            F.col("p.level").alias("level"),
            F.col("p.augments").alias("augments"),
            F.col("p.units").alias("units"),
        ).alias("landing"),
    )
    latest = rows.groupBy("match_id", "puuid").agg(F.max("landing").alias("l"))
    return latest.select(
        "match_id",
        "puuid",
        "l.fetched_at",
        "l.region",
        "l.game_datetime",
        "l.placement",
        "l.level",
        "l.augments",
        F.size("l.units").alias("n_units"),
        "l.units",
    )
