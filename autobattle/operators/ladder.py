"""Ladder snapshots: positions, resolution to players and movement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ladder_positions(snapshots: DataFrame) -> DataFrame:
    """One row per ladder entry, numbered from 1 in response order."""
    return snapshots.select(
        "snapshot_id", "region", "fetched_at", F.posexplode("entries").alias("pos", "e")
    ).select(
        "snapshot_id",
        "region",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.summonerId").alias("summoner_id"),
        F.col("e.leaguePoints").alias("league_points"),
    )


def resume_from_position(positions: DataFrame, start_from: int) -> DataFrame:
    """Entries from ``start_from`` on, inclusive, keeping their numbers."""
    return positions.where(F.col("position") >= F.lit(start_from))


def player_ids(summoners: DataFrame) -> DataFrame:
    """Distinct ``(region, summoner_id, puuid)`` of the player fetches."""
    return summoners.select("region", "summoner_id", "puuid").distinct()


def resolve_player_ids(positions: DataFrame, summoners: DataFrame) -> DataFrame:
    """Ladder entries with the puuid(s) their summoner id resolves to.

    Entries that resolve to nothing are skipped; matching is exact.
    """
    return positions.join(player_ids(summoners), ["region", "summoner_id"], "inner")


def unresolved_entries(positions: DataFrame, summoners: DataFrame) -> DataFrame:
    """Ladder entries whose summoner id matches no player record of their region."""
    known = summoners.select("region", "summoner_id").distinct()
    return positions.join(known, ["region", "summoner_id"], "left_anti")


def ladder_movement(snapshots: DataFrame) -> DataFrame:
    """Position and league-point change of each entry against the previous snapshot.

    The previous snapshot is found on the snapshot table itself (one row per
    response), so the window never sees the entries; the entries of the
    previous snapshot are then joined by summoner id.
    """
    # Snapshots landed at the same instant are not earlier ones: the frame ends just before it.
    earlier = Window.partitionBy("region").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    prev = snapshots.select(
        "snapshot_id", F.max(F.struct("fetched_at", "snapshot_id")).over(earlier)["snapshot_id"].alias("prev_snapshot_id")
    )
    entries = ladder_positions(snapshots)
    first_seen = entries.groupBy("snapshot_id", "summoner_id").agg(
        F.min(F.struct("position", "league_points")).alias("first")
    ).select(
        F.col("snapshot_id").alias("prev_snapshot_id"),
        "summoner_id",
        F.col("first.position").alias("prev_position"),
        F.col("first.league_points").alias("prev_points"),
    )
    current = entries.join(prev, ["snapshot_id"], "left")
    joined = current.join(first_seen, ["prev_snapshot_id", "summoner_id"], "left")
    return joined.select(
        "snapshot_id",
        "region",
        "position",
        "summoner_id",
        "prev_position",
        "prev_points",
        (F.col("prev_position") - F.col("position")).alias("position_change"),
        (F.col("league_points") - F.col("prev_points")).alias("points_change"),
    )
