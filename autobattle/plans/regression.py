"""Line fits over point files and over match participants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.operators.regression import fit_line
from autobattle.plans.common import distinct_participants
from autobattle.sources.point_files import scan_xy_pairs as read_points
from autobattle.sources.tables import read_table


def scan_xy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point files read as (x, y) doubles, flagging lines that are not points."""
    return read_points(read_table(spark, tables_dir, "point_lines"))


def fit_xy_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, means, slope and intercept of the points, in one pass."""
    return fit_line(read_points(read_table(spark, tables_dir, "point_lines")))


def xy_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_xy_line(spark, tables_dir).select("n", "x_bar", "y_bar")


def ols_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_xy_line(spark, tables_dir).select("slope")


def ols_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_xy_line(spark, tables_dir).select("intercept")


def fit_placement_on_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement fitted as a straight line of player level."""
    parts = distinct_participants(spark, tables_dir).where(F.col("level").isNotNull())
    return fit_line(parts.select(F.col("level").cast("double").alias("x"), F.col("placement").cast("double").alias("y")))


def placement_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average placement, board size and top-four share per player level."""
    parts = distinct_participants(spark, tables_dir).where(F.col("level").isNotNull())
    return parts.groupBy("level").agg(
        F.count(F.lit(1)).alias("participants"),
        F.avg("placement").alias("avg_placement"),
        F.avg("n_units").alias("avg_units"),
        F.avg(F.when(F.col("placement") <= 4, 1.0).otherwise(0.0)).alias("top_four_share"),
    )


def player_avg_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: distinct matches, mean placement, top-four share, active period."""
    parts = distinct_participants(spark, tables_dir)
    return parts.groupBy("puuid").agg(
        F.countDistinct("match_id").alias("matches"),
        F.avg("placement").alias("avg_placement"),
        F.avg(F.when(F.col("placement") <= 4, 1.0).otherwise(0.0)).alias("top_four_share"),
        F.timestamp_millis(F.min("game_datetime")).alias("first_game"),
        F.timestamp_millis(F.max("game_datetime")).alias("last_game"),
    )


# Reference SQL (DuckDB dialect) for the point-file jobs, over the landed
# tables registered as views under their own names.

_POINTS_CTE = r"""
WITH f AS (SELECT file_name, line_no, string_split(line, ', ') AS parts FROM point_lines),
t AS (
  SELECT file_name, line_no,
         CASE WHEN len(parts) >= 2 THEN trim(parts[1], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS xs,
         CASE WHEN len(parts) >= 2 THEN trim(parts[2], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS ys
  FROM f
),
v AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(xs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(xs AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(ys, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ys AS DOUBLE) END AS y
  FROM t
),
points AS (
  SELECT file_name, line_no,
         CASE WHEN isfinite(x) AND isfinite(y) THEN x END AS x,
         CASE WHEN isfinite(x) AND isfinite(y) THEN y END AS y,
         COALESCE(isfinite(x) AND isfinite(y), false) AS valid
  FROM v
)
"""

XY_PAIRS_SQL = _POINTS_CTE + "SELECT file_name, line_no, x, y, valid FROM points"

XY_LINE_FIT_SQL = _POINTS_CTE + """
SELECT CAST(regr_count(y, x) AS BIGINT) AS n, regr_avgx(y, x) AS x_bar, regr_avgy(y, x) AS y_bar,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM points WHERE valid
"""

XY_MEANS_SQL = _POINTS_CTE + """
SELECT CAST(regr_count(y, x) AS BIGINT) AS n, regr_avgx(y, x) AS x_bar, regr_avgy(y, x) AS y_bar
FROM points WHERE valid
"""

XY_SLOPE_SQL = _POINTS_CTE + "SELECT CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope FROM points WHERE valid"

XY_INTERCEPT_SQL = _POINTS_CTE + (
    "SELECT CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept FROM points WHERE valid"
)


def augment_avg_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick count, mean placement and top-four share of each augment.

    Participants are the distinct (match_id, puuid) of valid landed
    documents, latest landing first; an augment taken twice by one
    participant counts once for that participant.
    """
    parts = distinct_participants(spark, tables_dir)
    picks = parts.select("placement", F.explode(F.array_distinct("augments")).alias("augment")).where(
        F.col("augment").isNotNull()
    )
    return picks.groupBy("augment").agg(
        F.count(F.lit(1)).alias("picks"),
        F.avg("placement").alias("avg_placement"),
        F.avg(F.when(F.col("placement") <= 4, 1.0).otherwise(0.0)).alias("top_four_share"),
    )
