"""The crawler's history files: one match document per line.

Ladder crawls write ``<region>player<position>_match_history.txt``; other
files (the single-player crawl) carry no ladder position.  Files can arrive as
plain text or already landed as a table of ``(file_name, crawled_at,
line_no, value)`` rows; both give the same columns here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.sources.text_files import read_text_files

# Base name of a ladder crawl's history file.
LADDER_FILE_PATTERN = r"^([A-Za-z0-9]+)player([0-9]+)_match_history\.txt$"


def base_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def ladder_region(path: Column) -> Column:
    """Region of a ladder history file, NULL for other files."""
    return F.nullif(F.regexp_extract(base_name(path), LADDER_FILE_PATTERN, 1), F.lit(""))


def ladder_position(path: Column) -> Column:
    """Ladder position of a ladder history file, NULL for other files."""
    digits = F.nullif(F.regexp_extract(base_name(path), LADDER_FILE_PATTERN, 2), F.lit(""))
    return digits.try_cast("int")


def is_ladder_file(path: Column) -> Column:
    return F.regexp_like(base_name(path), F.lit(LADDER_FILE_PATTERN))


def scan_match_history(history_lines: DataFrame) -> DataFrame:
    """History rows with region and ladder position taken from the file name.

    Every row is kept, blank lines and repeats included.
    """
    name = F.col("file_name")
    return history_lines.select(
        "file_name",
        ladder_region(name).alias("region"),
        ladder_position(name).alias("position"),
        "crawled_at",
        "line_no",
        "value",
    )


def read_history_text(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read history text files into ``(file_name, crawled_at, line_no, value)``.

    ``crawled_at`` is the file's modification time; line numbers are exact
    positions in each file.
    """
    lines = read_text_files(spark, path, base)
    return lines.select("file_name", F.col("modified_at").alias("crawled_at"), "line_no", F.col("line").alias("value"))
