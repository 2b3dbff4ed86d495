"""Typed match documents with validation, from dumps or JSON text.

One JSON read per document yields every field the jobs use plus a defect
reason.  The reasons, in the order they are tested:

``empty``            NULL or whitespace-only text
``unparseable``      neither JSON nor a Python dict dump
``no_match_id``      no ``metadata.match_id``
``no_participants``  no ``info.participants`` list
``bad_participant``  a participant without an integer placement or a units list
``bad_unit``         a unit without integer rarity or tier, or whose
                     ``character_id`` has no non-empty second ``_`` token

Rarity and tier outside their usual ranges are not defects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from autobattle.functions.literal_text import JSON_READ_OPTIONS, is_blank, python_literal_without_booleans
from autobattle.functions.units import has_character_name
from autobattle.schemas import WRAPPED_DOCUMENT

EMPTY = "empty"
UNPARSEABLE = "unparseable"
NO_MATCH_ID = "no_match_id"
NO_PARTICIPANTS = "no_participants"
BAD_PARTICIPANT = "bad_participant"
BAD_UNIT = "bad_unit"

# Reasons after which the document still has its own match id.
REASONS_WITH_MATCH_ID = (NO_PARTICIPANTS, BAD_PARTICIPANT, BAD_UNIT)



def _bad_unit(u: Column) -> Column:
    return u.isNull() | u["rarity"].isNull() | u["tier"].isNull() | ~has_character_name(u["character_id"])


def _bad_participant(p: Column) -> Column:
    return p.isNull() | p["placement"].isNull() | p["units"].isNull()


def parse_documents(df: DataFrame, value_col: str = "value", schema: StructType = WRAPPED_DOCUMENT) -> DataFrame:
    """Append typed document columns and a defect reason to ``df``.

    Added columns: ``error`` (NULL for a valid document, else the reason) and
    ``doc``, a struct of ``match_id``, ``participant_ids``
    (``metadata.participants``), ``game_datetime``, ``game_version``,
    ``set_number`` and ``participants`` (puuid, placement, level, units).  Fields are filled as far as the
    document allows even when it is defective, so reports can still use the
    id of a document with a bad unit.

    The JSON read sits inside a generator so that filters on its result are
    not pushed below it and the document is parsed exactly once.
    """
    text = F.col(value_col)
    wrapped = F.concat(F.lit('{"doc": '), python_literal_without_booleans(text), F.lit(', "complete": 1}'))
    parsed = F.when(~is_blank(text), F.from_json(wrapped, schema, JSON_READ_OPTIONS))
    out = df.select("*", F.explode(F.array(parsed)).alias("_parsed"))

    doc = F.col("_parsed.doc")
    parts = doc["info"]["participants"]
    error = (
        F.when(is_blank(text), F.lit(EMPTY))
        .when(F.col("_parsed.complete").isNull(), F.lit(UNPARSEABLE))
        .when(doc["metadata"]["match_id"].isNull(), F.lit(NO_MATCH_ID))
        .when(parts.isNull(), F.lit(NO_PARTICIPANTS))
        .when(F.exists(parts, _bad_participant), F.lit(BAD_PARTICIPANT))
        .when(F.exists(parts, lambda p: F.exists(p["units"], _bad_unit)), F.lit(BAD_UNIT))
    )
    complete = F.col("_parsed.complete").isNotNull()
    fields = F.struct(
        doc["metadata"]["match_id"].alias("match_id"),
        doc["metadata"]["participants"].alias("participant_ids"),
        doc["info"]["game_datetime"].alias("game_datetime"),
        doc["info"]["game_version"].alias("game_version"),
        doc["info"]["set_number"].alias("set_number"),
        parts.alias("participants"),
    )
    return out.select(
        *[F.col(c) for c in df.columns],
        error.alias("error"),
        F.when(complete, fields).alias("doc"),
    )


def boards_of(participants: Column) -> Column:
    """Participants narrowed to ``(placement, units)`` boards, in document order."""
    return F.transform(
        participants,
        lambda p: F.struct(p["placement"].alias("placement"), p["units"].alias("units")),
    )


def valid_documents(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_documents` whose document has no defect."""
    return parsed.where(F.col("error").isNull())


def latest_matches(parsed: DataFrame) -> DataFrame:
    """Each match of the valid landed documents once: ``match_id``, ``game_datetime`` and ``participants``.

    The latest landing counts; of landings at the same time, the one with the
    least requested match id.
    """
    docs = valid_documents(parsed).select(
        F.col("doc.match_id").alias("match_id"),
        F.struct((-F.unix_micros("fetched_at")).alias("age"), F.col("match_id").alias("requested")).alias("landing"),
        F.struct("doc.game_datetime", "doc.participants").alias("match"),
    )
    return docs.groupBy("match_id").agg(F.min_by("match", "landing").alias("match")).select("match_id", "match.*")


def documents_with_id(parsed: DataFrame) -> DataFrame:
    """Rows whose document parses and carries its own match id."""
    return parsed.where(F.col("error").isNull() | F.col("error").isin(*REASONS_WITH_MATCH_ID))
