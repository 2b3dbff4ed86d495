"""User board files: one ``Name, tier`` slot per line, one file per board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.functions.barrier import evaluate_once
from autobattle.functions.parsing import strict_int, strip_spaces


def scan_user_board(user_boards: DataFrame) -> DataFrame:
    """Typed ``(character, tier)`` slots; the file name is the board id.

    The line is split at each ', '.  The name is kept exactly as typed (case,
    spaces); the tier has its surrounding spaces removed and must be a
    base-10 integer.  Further fields are ignored.  Lines that are not a slot
    have ``valid`` false and NULL character and tier.
    """
    fields = F.split(F.col("line"), ", ")
    tier = F.when(F.size(fields) >= 2, strict_int(strip_spaces(F.get(fields, 1))))
    typed = evaluate_once(
        user_boards.select(F.col("file_name").alias("board_id"), "line_no", "line"),
        _name=F.get(fields, 0),
        _tier=tier,
    )
    return typed.select(
        "board_id",
        "line_no",
        F.when(F.col("_tier").isNotNull(), F.col("_name")).alias("character"),
        F.col("_tier").alias("tier"),
        F.col("_tier").isNotNull().alias("valid"),
    )


def valid_slots(slots: DataFrame) -> DataFrame:
    return slots.where("valid").select("board_id", "line_no", "character", "tier")
