"""Jobs over the crawler's landed API responses: ladder, players, match lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autobattle.operators import ladder, players
from autobattle.operators.documents import documents_with_id, latest_matches
from autobattle.plans.common import parsed_match_documents
from autobattle.session import materialize
from autobattle.sources.tables import read_table

# Page sizes of the ladder crawl and of the single-player crawl.
LADDER_PAGE = 25
PLAYER_PAGE = 20


def ladder_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot's entries numbered from 1 in response order."""
    return ladder.ladder_positions(read_table(spark, tables_dir, "ladder_snapshots"))


def resume_from_position(spark: SparkSession, tables_dir: str, start_from: int = 2) -> DataFrame:
    """Ladder entries from a start position on, so a stopped crawl restarts there."""
    positions = ladder.ladder_positions(read_table(spark, tables_dir, "ladder_snapshots"))
    return ladder.resume_from_position(positions, start_from).select("snapshot_id", "region", "position", "summoner_id")


def resolve_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ladder entries mapped to the puuids of their summoner ids."""
    positions = ladder.ladder_positions(read_table(spark, tables_dir, "ladder_snapshots"))
    summoners = read_table(spark, tables_dir, "summoners")
    return ladder.resolve_player_ids(positions, summoners).select(
        "snapshot_id", "region", "position", "summoner_id", "puuid"
    )


def unresolved_ladder_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ladder entries whose summoner id matches no player record."""
    positions = ladder.ladder_positions(read_table(spark, tables_dir, "ladder_snapshots"))
    summoners = read_table(spark, tables_dir, "summoners")
    return ladder.unresolved_entries(positions, summoners).select("snapshot_id", "region", "position", "summoner_id")


def ladder_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and league-point change of each entry against the previous snapshot."""
    return ladder.ladder_movement(read_table(spark, tables_dir, "ladder_snapshots"))


def recent_matches(spark: SparkSession, tables_dir: str, count: int = LADDER_PAGE, start: int = 0) -> DataFrame:
    """Each player's newest matches, ``count`` after skipping ``start``."""
    return players.recent_matches(read_table(spark, tables_dir, "match_lists"), count, start)


def attach_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed document of every listed (player, match) pair."""
    pairs = read_table(spark, tables_dir, "match_lists").select("region", "puuid", "match_id").distinct()
    docs = read_table(spark, tables_dir, "match_documents")
    return players.attach_match_documents(pairs, docs).select("region", "puuid", "match_id", "value")


def ladder_histories(
    spark: SparkSession, tables_dir: str, start_from: int = 1, count: int = LADDER_PAGE, start: int = 0
) -> DataFrame:
    """For each ladder position from ``start_from`` on, the player's newest documents."""
    positions = ladder.ladder_positions(read_table(spark, tables_dir, "ladder_snapshots"))
    summoners = read_table(spark, tables_dir, "summoners")
    resolved = ladder.resolve_player_ids(ladder.resume_from_position(positions, start_from), summoners)
    recent = players.recent_matches(read_table(spark, tables_dir, "match_lists"), count, start)
    listed = materialize(resolved.join(recent, ["region", "puuid"], "inner"), "listed-matches")  # used twice below
    docs = read_table(spark, tables_dir, "match_documents")
    return players.attach_match_documents(listed, docs).select(
        "snapshot_id", "region", "position", "puuid", "match_id", "rank", "value"
    )


def player_histories(spark: SparkSession, tables_dir: str, count: int = PLAYER_PAGE) -> DataFrame:
    """The newest documents of every known (region, summoner id)."""
    summoners = read_table(spark, tables_dir, "summoners")
    ids = ladder.player_ids(summoners)
    recent = players.recent_matches(read_table(spark, tables_dir, "match_lists"), count, 0)
    listed = materialize(ids.join(recent, ["region", "puuid"], "inner"), "listed-matches")  # used twice below
    docs = read_table(spark, tables_dir, "match_documents")
    return players.attach_match_documents(listed, docs).select(
        "region", "summoner_id", "puuid", "match_id", "rank", "value"
    )


def lookup_players_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name lookups with the players they find, or found = false."""
    return players.lookup_players_by_name(
        read_table(spark, tables_dir, "name_lookups"), read_table(spark, tables_dir, "summoners")
    )


def player_game_reports(spark: SparkSession, tables_dir: str, count: int = PLAYER_PAGE) -> DataFrame:
    """Name lookups answered with the ``count`` newest games of the players they find."""
    found = lookup_players_by_name(spark, tables_dir)
    return players.game_reports(found, latest_matches(parsed_match_documents(spark, tables_dir)), count)


def uncrawled_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players seen in landed matches whose match list was never fetched: the next to crawl."""
    return players.uncrawled_players(
        documents_with_id(parsed_match_documents(spark, tables_dir)),
        read_table(spark, tables_dir, "match_lists"),
        read_table(spark, tables_dir, "summoners"),
    )


def summoner_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's runs of the same name over time."""
    return players.summoner_name_history(read_table(spark, tables_dir, "summoners"))


def history_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: matches listed, listings, fetches and the span they cover."""
    return players.history_depth(read_table(spark, tables_dir, "match_lists"))


def missing_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed match ids for which no document was ever landed."""
    return players.missing_documents(
        read_table(spark, tables_dir, "match_lists"), read_table(spark, tables_dir, "match_documents")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# landed tables registered as views under their own names.

LADDER_POSITIONS_SQL = """
SELECT snapshot_id, region, fetched_at, CAST(pos AS INTEGER) AS position,
       e.summonerId AS summoner_id, e.leaguePoints AS league_points
FROM (SELECT snapshot_id, region, fetched_at, UNNEST(entries) AS e,
             generate_subscripts(entries, 1) AS pos
      FROM ladder_snapshots)
"""

RESUMED_POSITIONS_SQL = """
SELECT snapshot_id, region, CAST(pos AS INTEGER) AS position, e.summonerId AS summoner_id
FROM (SELECT snapshot_id, region, UNNEST(entries) AS e, generate_subscripts(entries, 1) AS pos
      FROM ladder_snapshots)
WHERE pos >= 2
"""

RESOLVED_PLAYER_IDS_SQL = """
WITH pos AS (
  SELECT snapshot_id, region, CAST(p AS INTEGER) AS position, e.summonerId AS summoner_id
  FROM (SELECT snapshot_id, region, UNNEST(entries) AS e, generate_subscripts(entries, 1) AS p
        FROM ladder_snapshots)
), ids AS (SELECT DISTINCT region, summoner_id, puuid FROM summoners)
SELECT pos.snapshot_id, pos.region, pos.position, pos.summoner_id, ids.puuid
FROM pos JOIN ids ON pos.region = ids.region AND pos.summoner_id = ids.summoner_id
"""

UNRESOLVED_ENTRIES_SQL = """
WITH pos AS (
  SELECT snapshot_id, region, CAST(p AS INTEGER) AS position, e.summonerId AS summoner_id
  FROM (SELECT snapshot_id, region, UNNEST(entries) AS e, generate_subscripts(entries, 1) AS p
        FROM ladder_snapshots)
)
SELECT * FROM pos
WHERE NOT EXISTS (SELECT 1 FROM summoners s
                  WHERE s.region = pos.region AND s.summoner_id = pos.summoner_id)
"""

LADDER_MOVEMENT_SQL = """
WITH snaps AS (
  SELECT snapshot_id, region, fetched_at,
         LAG(snapshot_id) OVER (PARTITION BY region ORDER BY fetched_at, snapshot_id) AS prev_id,
         LAG(fetched_at) OVER (PARTITION BY region ORDER BY fetched_at, snapshot_id) AS prev_at
  FROM ladder_snapshots
), pos AS (
  SELECT snapshot_id, region, CAST(p AS INTEGER) AS position, e.summonerId AS summoner_id,
         e.leaguePoints AS league_points
  FROM (SELECT snapshot_id, region, UNNEST(entries) AS e, generate_subscripts(entries, 1) AS p
        FROM ladder_snapshots)
), first_pos AS (
  SELECT snapshot_id, summoner_id, arg_min(position, position) AS position,
         arg_min(league_points, position) AS league_points
  FROM pos GROUP BY snapshot_id, summoner_id
)
SELECT pos.snapshot_id, pos.region, pos.position, pos.summoner_id,
       f.position AS prev_position, f.league_points AS prev_points,
       f.position - pos.position AS position_change,
       pos.league_points - f.league_points AS points_change
FROM pos
JOIN snaps ON snaps.snapshot_id = pos.snapshot_id
LEFT JOIN first_pos f
  ON snaps.prev_at < snaps.fetched_at AND f.snapshot_id = snaps.prev_id AND f.summoner_id = pos.summoner_id
"""

RECENT_MATCHES_SQL = """
SELECT region, puuid, match_id, match_seq, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY region, puuid ORDER BY match_seq DESC, match_id) AS rank
      FROM (SELECT DISTINCT region, puuid, match_id, match_seq FROM match_lists))
WHERE rank <= 25
"""

ATTACHED_DOCUMENTS_SQL = """
WITH latest AS (
  SELECT region, match_id, arg_max(value, fetched_at) AS value
  FROM match_documents WHERE value IS NOT NULL GROUP BY region, match_id
)
SELECT p.region, p.puuid, p.match_id, latest.value
FROM (SELECT DISTINCT region, puuid, match_id FROM match_lists) p
JOIN latest ON latest.region = p.region AND latest.match_id = p.match_id
"""

HISTORY_DEPTH_SQL = """
SELECT region, puuid, COUNT(DISTINCT match_id) AS matches, COUNT(*) AS listings,
       COUNT(DISTINCT fetched_at) AS fetches, MAX(match_seq) AS newest_seq, MIN(match_seq) AS oldest_seq,
       MAX(fetched_at) AS last_fetched_at
FROM match_lists GROUP BY region, puuid
"""

MISSING_DOCUMENTS_SQL = """
SELECT region, match_id, COUNT(*) AS listings, COUNT(DISTINCT puuid) AS players, MIN(fetched_at) AS first_listed
FROM match_lists l
WHERE NOT EXISTS (SELECT 1 FROM match_documents d
                  WHERE d.region = l.region AND d.match_id = l.match_id AND d.value IS NOT NULL)
GROUP BY region, match_id
"""

PLAYER_NAME_LOOKUPS_SQL = """
WITH current_names AS (
  SELECT region, puuid, arg_max(name, fetched_at) AS name
  FROM summoners WHERE name IS NOT NULL GROUP BY region, puuid
), requests AS (
  SELECT region, name, COUNT(*) AS requests FROM name_lookups GROUP BY region, name
)
SELECT r.region, r.name, c.puuid, c.puuid IS NOT NULL AS found, r.requests
FROM requests r LEFT JOIN current_names c ON c.region = r.region AND c.name = r.name
"""

NAME_RUNS_SQL = """
WITH named AS (
  SELECT region, puuid, name, fetched_at,
         CASE WHEN LAG(name) OVER (PARTITION BY region, puuid ORDER BY fetched_at) IS NOT DISTINCT FROM name
              THEN 0 ELSE 1 END AS new_run
  FROM summoners WHERE name IS NOT NULL
), runs AS (
  SELECT *, SUM(new_run) OVER (PARTITION BY region, puuid ORDER BY fetched_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM named
)
SELECT region, puuid, MIN(name) AS name, MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen,
       COUNT(*) AS fetches
FROM runs GROUP BY region, puuid, run
"""
