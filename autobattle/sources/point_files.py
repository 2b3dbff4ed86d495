"""Text files of ``x, y`` points for the line fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.functions.barrier import evaluate_once
from autobattle.functions.parsing import strict_double, strip_spaces


def scan_xy_pairs(point_lines: DataFrame) -> DataFrame:
    """Read each line as a pair of doubles, flagging lines that are not points.

    Fields are split at ', '; x and y are the first two with surrounding
    spaces removed, read as finite decimal numbers.  Further fields are
    ignored.
    """
    fields = F.split(F.col("line"), ", ")
    enough = F.size(fields) >= 2
    x = F.when(enough, strict_double(strip_spaces(F.get(fields, 0))))
    y = F.when(enough, strict_double(strip_spaces(F.get(fields, 1))))
    pairs = evaluate_once(point_lines.select("file_name", "line_no", "line"), _x=x, _y=y)
    valid = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    return pairs.select(
        "file_name",
        "line_no",
        F.when(valid, F.col("_x")).alias("x"),
        F.when(valid, F.col("_y")).alias("y"),
        valid.alias("valid"),
    )
