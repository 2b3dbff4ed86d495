"""Model-fitting jobs over past matches."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.functions.time import utc_millis
from autobattle.learning import ratings
from autobattle.learning.placement_model import fit_placement_model, score_boards
from autobattle.learning.strength_predictions import predict_from_strengths, prediction_errors, strength_to_placement
from autobattle.learning.strengths import fit_unit_strengths as fit_strengths
from autobattle.learning.weight_search import tune_weights
from autobattle.operators import boards as board_ops
from autobattle.operators.documents import latest_matches
from autobattle.operators.prediction import board_slots, predict_boards
from autobattle.plans.common import distinct_participants, history_unique_boards, landed_unique_boards, parsed_match_documents
from autobattle.session import materialize, new_work_path
from autobattle.sources.tables import read_table
from autobattle.sources.user_boards import scan_user_board

# Games from this UTC time on are held out for judging a model.
HOLDOUT_CUTOFF = "2026-03-16 00:00:00"

log = logging.getLogger(__name__)


def fit_unit_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latent strength per (character, tier) from every distinct valid match."""
    return fit_strengths(distinct_participants(spark, tables_dir))


def tune_rarity_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rarity and tier weights that minimise the predictor's error on past boards."""
    boards = materialize(history_unique_boards(spark, tables_dir), "past-boards")
    stats = board_ops.unit_avg_placement(board_ops.explode_units(boards))
    return tune_weights(boards, stats)


def learn_board_placement_model(spark: SparkSession, tables_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Train on games before the cutoff, save the model, predict later games."""
    parts = materialize(distinct_participants(spark, tables_dir), "participants")
    cut = F.lit(utc_millis(cutoff))
    train = parts.where(F.col("game_datetime") < cut)
    test = parts.where(F.col("game_datetime") >= cut)
    path = new_work_path(spark, "placement-model")
    fit_placement_model(train, path)
    scored = score_boards(test, path)
    return scored.select("match_id", "puuid", "placement", F.col("clipped").alias("prediction"))


def rate_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players rated by whom they outplaced in the landed matches."""
    return ratings.rate_players(latest_matches(parsed_match_documents(spark, tables_dir)))


def predict_both_ways(slots: DataFrame, learned: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key``, ``average_prediction`` and ``strength_prediction``, both learned from the boards ``learned``."""
    stats = board_ops.unit_avg_placement(board_ops.explode_units(learned))
    strengths = fit_strengths(learned)
    by_average = predict_boards(slots, stats, key).withColumnRenamed("predicted_placement", "average_prediction")
    by_strength = predict_from_strengths(slots, strengths, strength_to_placement(learned, strengths), key)
    return by_average.join(by_strength, list(key)).select(*key, "average_prediction", "strength_prediction")


def predict_with_unit_strengths(spark: SparkSession, tables_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """User boards and later games predicted from unit averages and from unit strengths.

    User boards learn from all games, and games from the cutoff on learn from earlier
    ones.  The mean absolute errors of both predictions over the later games are
    logged and stored under the work folder.
    """
    boards = materialize(landed_unique_boards(spark, tables_dir, carry=("game_datetime",)), "landed-boards")
    cut = F.lit(utc_millis(cutoff))
    later = boards.where(F.col("game_datetime") >= cut)
    users = predict_both_ways(scan_user_board(read_table(spark, tables_dir, "user_boards")), boards, ["board_id"])
    game_key = ["match_id", "placement"]
    games = predict_both_ways(board_slots(later, game_key), boards.where(F.col("game_datetime") < cut), game_key)
    both = users.select(F.lit("user").alias("kind"), "board_id", F.lit(None).cast("int").alias("placement"), "average_prediction", "strength_prediction")
    both = materialize(both.union(games.select(F.lit("game"), *games.columns)), "strength-predictions")
    errors = materialize(prediction_errors(both), "prediction-errors").first()
    log.warning("mean absolute error over %d later boards: %s by averages, %s by strengths", *errors)
    return both
