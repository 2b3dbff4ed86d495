"""Board files left by a flattening run: one board per line.

Format: ``"<match_id>", <placement>, ("<character_id>",<rarity>,<tier>), ...``
with comma-space between fields and a bare comma inside a unit.  An empty
board's line ends in comma-space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autobattle.functions.barrier import evaluate_once
from autobattle.functions.parsing import strict_int
from autobattle.functions.units import has_character_name

FIELD_SEPARATOR = ", "


def strip_board_punctuation(line: Column) -> Column:
    """Delete every double quote and parenthesis."""
    return F.translate(line, '"()', "")


def parse_board_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split board lines into match id, placement and raw unit tokens.

    Trailing separators are removed first (an empty board's line ends in
    one).  A line whose placement is missing or not an integer gets an
    ``error`` and NULL fields.
    """
    bare = F.regexp_replace(strip_board_punctuation(F.col(line_col)), r"(, )+\z", "")
    parts = F.split(bare, FIELD_SEPARATOR)
    others = [c for c in lines.columns if c != line_col]
    split = evaluate_once(lines.select(*others, parts.alias("_parts")), _placement=strict_int(F.get(F.col("_parts"), 1)))
    return split.select(
        *others,
        F.when(F.col("_placement").isNotNull(), F.get("_parts", 0)).alias("match_id"),
        F.col("_placement").alias("placement"),
        F.when(
            F.col("_placement").isNotNull(),
            F.slice("_parts", 3, F.greatest(F.size("_parts") - 2, F.lit(0))),
        ).alias("tokens"),
        F.when(F.col("_placement").isNull(), F.lit("placement missing or not an integer")).alias("error"),
    )


def _token_unit(token: Column) -> Column:
    parts = F.split(token, ",")
    return F.struct(
        F.get(parts, 0).alias("character_id"),
        strict_int(F.get(parts, 1)).alias("rarity"),
        strict_int(F.get(parts, 2)).alias("tier"),
    )


def _bad_unit(u: Column) -> Column:
    return u["rarity"].isNull() | u["tier"].isNull() | ~has_character_name(u["character_id"])


def parse_unit_tokens(parsed_lines: DataFrame) -> DataFrame:
    """Type each line's unit tokens into ``(character_id, rarity, tier)`` units.

    Input is :func:`parse_board_line` output.  A line is bad when it failed to
    split, or a token has fewer than three parts, a non-integer rarity or
    tier, or an id without a short name; bad lines have every typed column
    NULL and ``has_error`` true.  Token order and duplicates are kept.
    """
    others = [c for c in parsed_lines.columns if c not in ("match_id", "placement", "tokens", "error")]
    typed = evaluate_once(
        parsed_lines.select(*others, "match_id", "placement", "error", "tokens"),
        _units=F.transform("tokens", _token_unit),
    )
    typed = evaluate_once(typed, _has_error=F.col("error").isNotNull() | F.exists("_units", _bad_unit))
    has_error = F.col("_has_error")
    return typed.select(
        *others,
        F.when(~has_error, F.col("match_id")).alias("match_id"),
        F.when(~has_error, F.col("placement")).alias("placement"),
        F.when(~has_error, F.col("_units")).alias("units"),
        has_error.alias("has_error"),
    )


def format_board_line(match_id: Column, placement: Column, units: Column) -> Column:
    """Render a board as a board-file line; an empty board ends in ', '."""
    rendered = F.transform(
        units,
        lambda u: F.format_string('("%s",%d,%d)', u["character_id"], u["rarity"], u["tier"]),
    )
    return F.concat(
        F.lit('"'), match_id, F.lit('", '), placement.cast("string"), F.lit(FIELD_SEPARATOR),
        F.array_join(rendered, FIELD_SEPARATOR),
    )
