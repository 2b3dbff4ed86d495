"""Jobs that write history files, board files, typed boards and statistics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autobattle.operators import boards as board_ops
from autobattle.plans import crawl
from autobattle.operators.documents import parse_documents
from autobattle.operators.prediction import predict_boards
from autobattle.session import materialize, new_work_path
from autobattle.sources.board_files import format_board_line
from autobattle.sources.history_files import ladder_position, ladder_region, read_history_text
from autobattle.sources.table_store import TableStore, day_batches
from autobattle.sources.tables import read_table
from autobattle.sources.text_sink import read_partitioned_lines, write_partitioned_lines
from autobattle.sources.user_boards import scan_user_board

STATS_SCHEMA = "character string, rarity int, tier int, placement_sum bigint, n bigint, avg_placement double"


class DefectiveInputError(ValueError):
    """Raised when input holds defective documents and skipping was not asked for."""


# --- history files -----------------------------------------------------------


def latest_version_lines(versions: DataFrame, key: list[str]) -> DataFrame:
    """Lines of the latest ``crawled_at`` version per ``key``; double landings once."""
    # All steps go by ``key``, so the lines are moved once, and not again to be written by it.
    latest = F.max("crawled_at").over(Window.partitionBy(*key))
    chosen = versions.dropna(subset=key).withColumn("_latest", latest).where("crawled_at = _latest").drop("_latest")
    return chosen.dropDuplicates([*key, "line_no"])


def sink_match_history_to(spark: SparkSession, history_lines: DataFrame, path: str) -> DataFrame:
    """Write ladder history files partitioned by region and position.

    Versions are written in crawl order, one UTC crawl day per write; each
    write replaces only the (region, position) partitions it holds (dynamic
    overwrite) and within a day the latest version of a partition is the
    one written.  Returns the folder read back.
    """
    ladder = history_lines.select(
        ladder_region(F.col("file_name")).alias("region"),
        ladder_position(F.col("file_name")).alias("position"),
        "crawled_at",
        "line_no",
        "value",
    ).where(F.col("region").isNotNull())
    for _, batch in day_batches(ladder, "crawled_at", "history-versions"):
        write_partitioned_lines(latest_version_lines(batch, ["region", "position"]), path, ["region", "position"],
                                ["line_no"])
    back = read_partitioned_lines(spark, path)
    return back.select("region", F.col("position").cast("int").alias("position"), "line_no", "value")


def sink_match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "history_lines")
    return sink_match_history_to(spark, lines, new_work_path(spark, "history-files"))


# --- board files ---------------------------------------------------------------


def board_line_rows(parsed: DataFrame) -> DataFrame:
    """Every participant of every valid parsed line as a typed board and its line."""
    boards = board_ops.document_boards(parsed, keep=["file_name", "crawled_at", "line_no"])
    return boards.select(
        "file_name",
        "crawled_at",
        "line_no",
        "match_id",
        "placement",
        "units",
        format_board_line(F.col("match_id"), F.col("placement"), F.col("units")).alias("line"),
    )


def sink_board_lines_to(spark: SparkSession, history_lines: DataFrame, path: str) -> DataFrame:
    """Render the latest version of each history file as board lines.

    One text output per source file, in a folder named after it.  Returns
    ``(file_name, line)`` read back.
    """
    latest = history_lines.groupBy("file_name").agg(F.max("crawled_at").alias("crawled_at"))
    chosen = history_lines.join(latest, ["file_name", "crawled_at"], "left_semi")
    rows = board_line_rows(parse_documents(chosen))
    write_partitioned_lines(rows, path, ["file_name"], ["crawled_at", "line_no", "placement"], value_col="line",
                            dynamic=False)
    spark_back = spark.read.option("basePath", path).schema("value string, file_name string").text(path)
    return spark_back.select("file_name", F.col("value").alias("line"))


def sink_board_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "history_lines")
    return sink_board_lines_to(spark, lines, new_work_path(spark, "board-files"))


def parse_once(spark: SparkSession, parsed: DataFrame, path: str) -> DataFrame:
    """Store the typed documents (not the raw text) so later steps reuse one parse."""
    parsed.select("file_name", "crawled_at", "line_no", "error", "doc").write.parquet(path)
    return spark.read.parquet(path)


def set_aside_defects(parsed: DataFrame, path: str, on_error: str) -> None:
    """Write defective lines with their reason; fail on them unless skipping.

    ``on_error`` is ``"raise"`` (default for jobs) or ``"skip"``.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    defects = parsed.where(F.col("error").isNotNull()).select(
        "file_name", "crawled_at", "line_no", F.col("error").alias("reason")
    )
    defects.write.parquet(path)
    if on_error == "raise":
        found = parsed.sparkSession.read.parquet(path).limit(1).count()
        if found:
            raise DefectiveInputError(f"defective history lines set aside in {path}")


def flatten_histories_to(spark: SparkSession, history_lines: DataFrame, out: str, on_error: str = "raise") -> DataFrame:
    """Turn raw history files into typed boards and board files.

    Writes ``<out>/defects`` (file, line, reason), ``<out>/boards`` (typed
    boards as Parquet) and ``<out>/board_files`` (one text folder per source
    file, whose versions are written by separate tasks).  Identical repeated rows count once.  Returns the typed boards.
    """
    # Copies share (file_name, crawled_at, line_no); dropping them after the
    # parse shuffles the narrow typed rows instead of the raw text.
    typed = parse_documents(history_lines).dropDuplicates(["file_name", "crawled_at", "line_no"])
    parsed = parse_once(spark, typed, f"{out}/parsed")
    set_aside_defects(parsed, f"{out}/defects", on_error)
    rows = board_line_rows(parsed)
    rows.write.parquet(f"{out}/boards")
    boards = spark.read.parquet(f"{out}/boards")
    write_partitioned_lines(boards, f"{out}/board_files", ["file_name"], ["crawled_at", "line_no", "placement"],
                            value_col="line", dynamic=False, spread_by=["crawled_at"])
    return boards


def flatten_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "history_lines")
    return flatten_histories_to(spark, lines, new_work_path(spark, "flattened"), on_error="skip")


# --- statistics --------------------------------------------------------------


def refresh_unit_stats_to(spark: SparkSession, history_lines: DataFrame, path: str) -> DataFrame:
    """Rebuild the stored unit statistics as a whole and return the table read back.

    Each refresh commits a complete new version of the table (earlier
    versions stay on disk, unreferenced), so readers always see one whole
    table and running the job twice leaves the same content.
    """
    boards = board_ops.dedup_boards(board_ops.document_boards(parse_documents(history_lines)))
    stats = board_ops.unit_avg_placement(board_ops.explode_units(boards))
    store = TableStore(spark, path, replace={"unit_stats": STATS_SCHEMA})
    store.apply(f"refresh-{uuid.uuid4().hex}", lambda tables: {"unit_stats": stats})
    return store.read("unit_stats")


def refresh_unit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "history_lines")
    return refresh_unit_stats_to(spark, lines, new_work_path(spark, "unit-stats"))


def predict_from_histories_job(
    spark: SparkSession, history_lines: DataFrame, user_boards: DataFrame, out: str, on_error: str = "raise"
) -> DataFrame:
    """The main job with its outputs: defects, stored statistics, predictions.

    Defective history lines are written to ``<out>/defects`` (the job fails
    on them unless ``on_error="skip"``); statistics are stored in
    ``<out>/unit_stats`` and the predictions read them from there.
    """
    parsed = parse_once(spark, parse_documents(history_lines), f"{out}/parsed")
    set_aside_defects(parsed, f"{out}/defects", on_error)
    boards = board_ops.dedup_boards(board_ops.document_boards(parsed))
    board_ops.unit_avg_placement(board_ops.explode_units(boards)).write.parquet(f"{out}/unit_stats")
    stats = spark.read.schema(STATS_SCHEMA).parquet(f"{out}/unit_stats")
    return predict_boards(scan_user_board(user_boards), stats, ["board_id"])


# --- assembled histories ------------------------------------------------------------


def write_histories(rows: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write one history file per ``partition_cols`` value: documents newest first.

    Dynamic overwrite replaces only the partitions present in ``rows``; all
    other outputs (earlier positions of a resumed crawl) stay intact.
    """
    write_partitioned_lines(rows, path, partition_cols, ["rank"], value_col="value", dynamic=True)


def ladder_histories_to(spark: SparkSession, tables_dir: str, path: str, start_from: int = 1) -> DataFrame:
    """Assemble ladder histories from ``start_from`` on and write them.

    Outputs are partitioned by snapshot, region and position (a region has
    one ladder per snapshot).  A restart with a later ``start_from`` only
    computes and replaces the positions from there on.  Returns the rows
    written, stored once so they are computed once.
    """
    rows = materialize(crawl.ladder_histories(spark, tables_dir, start_from=start_from), "ladder-history-rows")
    write_histories(rows, path, ["snapshot_id", "region", "position"])
    return rows


def player_histories_to(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Assemble each known player's newest documents and write one file per player."""
    rows = materialize(crawl.player_histories(spark, tables_dir), "player-history-rows")
    write_histories(rows, path, ["region", "summoner_id"])
    return rows


def ladder_histories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder_histories_to(spark, tables_dir, new_work_path(spark, "ladder-histories"))


def player_histories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_histories_to(spark, tables_dir, new_work_path(spark, "player-histories"))


def predict_from_histories_with_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job over landed tables: defects and statistics stored, predictions returned.

    Defective lines are set aside and skipped rather than failing the run.
    """
    out = new_work_path(spark, "predictions")
    lines = read_table(spark, tables_dir, "history_lines")
    boards = read_table(spark, tables_dir, "user_boards")
    return predict_from_histories_job(spark, lines, boards, out, on_error="skip")


def flatten_history_files(spark: SparkSession, history_path: str, out: str, on_error: str = "raise") -> DataFrame:
    """Flatten a folder of crawler history text files (see :func:`flatten_histories_to`)."""
    return flatten_histories_to(spark, read_history_text(spark, history_path, base=history_path), out, on_error)
