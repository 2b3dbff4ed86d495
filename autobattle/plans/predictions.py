"""Placement prediction jobs: statistics, user boards and the weighted mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.functions.time import utc_millis
from autobattle.functions.formatting import format_breakdown_line as render_breakdown
from autobattle.functions.weights import ALTERNATE_WEIGHTS, DEFAULT_WEIGHTS, Weights
from autobattle.operators import boards as board_ops
from autobattle.operators import ladder, players
from autobattle.operators import prediction as ops
from autobattle.operators.documents import parse_documents, valid_documents
from autobattle.operators.suggestions import suggest_units
from autobattle.plans.common import history_unique_boards, history_unit_stats, landed_unique_boards, landed_unit_stats
from autobattle.plans.crawl import LADDER_PAGE
from autobattle.session import materialize
from autobattle.sources.board_files import parse_board_line as split_board_lines
from autobattle.sources.board_files import parse_unit_tokens as type_unit_tokens
from autobattle.sources.tables import read_table
from autobattle.sources.user_boards import scan_user_board as read_slots
from autobattle.sources.user_boards import valid_slots


def scan_user_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User board files as typed (character, tier) slots."""
    return read_slots(read_table(spark, tables_dir, "user_boards"))


def predict_user_boards(spark: SparkSession, tables_dir: str, stats: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """One prediction per user board file, every board id included."""
    slots = read_slots(read_table(spark, tables_dir, "user_boards"))
    return ops.predict_boards(slots, stats, ["board_id"], weights)


def predict_from_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job: statistics from history files, predictions for user boards."""
    return predict_user_boards(spark, tables_dir, history_unit_stats(spark, tables_dir))


def predict_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for user boards from statistics of the landed documents."""
    return predict_user_boards(spark, tables_dir, landed_unit_stats(spark, tables_dir))


def alternate_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions with the second factor tables in place of the default ones."""
    return predict_user_boards(spark, tables_dir, history_unit_stats(spark, tables_dir), ALTERNATE_WEIGHTS)


def board_line_unit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit statistics from board files: good lines only, de-duplicated boards."""
    typed = type_unit_tokens(split_board_lines(read_table(spark, tables_dir, "board_lines")))
    boards = typed.where(~F.col("has_error")).select("match_id", "placement", "units")
    return board_ops.unit_avg_placement(board_ops.explode_units(board_ops.dedup_boards(boards)))


def predict_from_board_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for user boards from board files of an earlier run."""
    return predict_user_boards(spark, tables_dir, board_line_unit_stats(spark, tables_dir))


def join_board_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid user slot joined to every statistic of its character and tier."""
    slots = valid_slots(read_slots(read_table(spark, tables_dir, "user_boards")))
    return ops.join_board_stats(slots, history_unit_stats(spark, tables_dir))


def unit_effective_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit statistic with its weights, factors and weighted placement."""
    return ops.unit_effective_weights(history_unit_stats(spark, tables_dir))


def format_breakdown_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each joined slot-statistic row as its printed breakdown line."""
    joined = join_board_stats(spark, tables_dir)
    line = render_breakdown(F.col("character"), F.col("tier"), F.col("rarity"), F.col("avg_placement"), F.col("weight"))
    return joined.select("board_id", "line_no", "rarity", line.alias("line"))


def score_past_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every de-duplicated past board scored as if a user had entered it."""
    boards = history_unique_boards(spark, tables_dir)
    stats = board_ops.unit_avg_placement(board_ops.explode_units(boards))
    key = ["match_id", "placement"]
    scored = ops.predict_boards(ops.board_slots(boards, key), stats, key)
    return scored.select(
        *key, "matched_rows", "predicted_placement",
        (F.col("predicted_placement") - F.col("placement")).alias("error"),
    )


# Games from this UTC time on are scored with statistics of earlier games.
BACKTEST_CUTOFF = "2026-03-16 00:00:00"


def backtest_predictions(spark: SparkSession, tables_dir: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Prediction error per game version: statistics before a cutoff, boards after it."""
    boards = landed_unique_boards(spark, tables_dir, carry=("game_datetime", "game_version"))
    cutoff_ms = F.lit(utc_millis(cutoff))
    before = boards.where(F.col("game_datetime") < cutoff_ms)
    after = boards.where(F.col("game_datetime") >= cutoff_ms)
    stats = board_ops.unit_avg_placement(board_ops.explode_units(before))
    key = ["match_id", "placement", "game_version"]
    scored = ops.predict_boards(ops.board_slots(after, key), stats, key)
    return scored.groupBy("game_version").agg(
        F.count(F.lit(1)).alias("boards"),
        F.count("predicted_placement").alias("predicted"),
        F.avg(F.abs(F.col("predicted_placement") - F.col("placement"))).alias("mae"),
    )


def suggest_next_units(spark: SparkSession, tables_dir: str, min_n: int = 30) -> DataFrame:
    """For each user board, the three units whose addition gives the best predicted placement.

    Only units of the newest game set that were fielded ``min_n`` times or more are suggested.
    """
    boards = materialize(landed_unique_boards(spark, tables_dir, carry=("set_number",)), "set-boards")
    stats = materialize(board_ops.unit_avg_placement(board_ops.explode_units(boards)), "unit-stats")
    newest = boards.agg(F.max("set_number")).first()[0]
    fielded = board_ops.explode_units(boards.where(F.col("set_number") == F.lit(newest))).groupBy("character", "tier").count()
    slots = read_slots(read_table(spark, tables_dir, "user_boards"))
    return suggest_units(slots, stats, fielded.where(F.col("count") >= min_n).select("character", "tier"))


def predict_from_region_ladder(spark: SparkSession, tables_dir: str, regions: list[str] | None = None) -> DataFrame:
    """The whole job for chosen regions (default: all with a ladder), each by itself.

    A region's newest ladder snapshot names its players.  Their newest matches give the
    region's unit statistics, and these a prediction for every user board.  Only
    the ladders, match lists and documents of the chosen regions are used.
    """
    snapshots = read_table(spark, tables_dir, "ladder_snapshots")
    if regions is None:
        regions = [r["region"] for r in snapshots.select("region").distinct().collect()]  # one row per game server
    regions = sorted(set(regions))

    def chosen(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name).where(F.col("region").isin(regions))

    newest = chosen("ladder_snapshots").groupBy("region").agg(F.max(F.struct("fetched_at", "snapshot_id", "entries")).alias("s")).select("region", "s.*")
    ranked = ladder.resolve_player_ids(ladder.ladder_positions(newest), chosen("summoners")).select("region", "puuid").distinct()
    lists = chosen("match_lists").join(ranked, ["region", "puuid"], "left_semi")
    # A match that several players list is fetched and parsed once.
    listed = materialize(players.recent_matches(lists, LADDER_PAGE).select("region", "match_id").distinct(), "region-matches")
    docs = players.attach_match_documents(listed, chosen("match_documents"))
    games = valid_documents(parse_documents(docs)).select("region", "doc.match_id", board_ops.boards_of("doc.participants").alias("boards"))
    games = materialize(games, "region-boards")
    boards = board_ops.least_board_per_key(
        board_ops.drop_empty_boards(games.select("region", "match_id", F.inline("boards"))), ["region", *board_ops.BOARD_KEY]
    )
    stats = board_ops.unit_avg_placement(board_ops.explode_units(boards, keep=["region"]), by=["region"])
    slots = read_slots(read_table(spark, tables_dir, "user_boards"))
    slots = slots.withColumn("region", F.explode(F.array(*map(F.lit, regions)).cast("array<string>")))
    predicted = ops.predict_boards(slots, stats, ["region", "board_id"], by=["region"])
    matches = games.groupBy("region").agg(F.countDistinct("match_id").alias("matches"))
    return predicted.join(matches, "region", "left").select(
        "region", "board_id", F.coalesce("matches", F.lit(0)).alias("matches"), "matched_rows", "predicted_placement"
    )


# Reference SQL (DuckDB dialect) for reading user boards.
USER_BOARD_SLOTS_SQL = r"""
WITH f AS (SELECT file_name, line_no, string_split(line, ', ') AS parts FROM user_boards),
t AS (
  SELECT file_name, line_no, parts[1] AS name,
         CASE WHEN len(parts) >= 2 THEN trim(parts[2], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS ts
  FROM f
),
v AS (
  SELECT file_name, line_no, name,
         CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN TRY_CAST(ts AS INTEGER) END AS tier
  FROM t
)
SELECT file_name AS board_id, line_no, CASE WHEN tier IS NOT NULL THEN name END AS character, tier,
       tier IS NOT NULL AS valid
FROM v
"""
