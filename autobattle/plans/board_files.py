"""Jobs over board files left by an earlier flattening run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.operators import boards as board_ops
from autobattle.operators.prediction import predict_boards
from autobattle.sources import board_files
from autobattle.sources.user_boards import scan_user_board
from autobattle.sources.tables import read_table
from autobattle.sources.text_files import read_text_files


def parse_board_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board-file lines split into match id, placement and raw unit tokens."""
    lines = read_table(spark, tables_dir, "board_lines").select("file_name", "line_no", "line")
    return board_files.parse_board_line(lines)


def parse_unit_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board-file lines with typed units, bad lines flagged."""
    return board_files.parse_unit_tokens(parse_board_line(spark, tables_dir))


def predict_from_board_files(spark: SparkSession, board_folder: str, user_folder: str) -> DataFrame:
    """Predict user board files from every board file of a folder, read as one input.

    Board ids are the user files' paths relative to ``user_folder``.
    """
    board_lines = read_text_files(spark, board_folder).select("file_name", "line_no", "line")
    typed = board_files.parse_unit_tokens(board_files.parse_board_line(board_lines))
    boards = typed.where(~F.col("has_error")).select("match_id", "placement", "units")
    stats = board_ops.unit_avg_placement(board_ops.explode_units(board_ops.dedup_boards(boards)))
    slots = scan_user_board(read_text_files(spark, user_folder, base=user_folder).select("file_name", "line_no", "line"))
    return predict_boards(slots, stats, ["board_id"])
