"""Column expressions on units and character ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def character_name(character_id: Column) -> Column:
    """The short character name: the second ``_``-separated token of the id.

    ``S11_Wyrm_Amber`` and ``S12_Wyrm_Jade`` both give ``Wyrm``; an id
    without a non-empty second token gives NULL.
    """
    return F.nullif(F.split_part(character_id, F.lit("_"), F.lit(2)), F.lit(""))


def has_character_name(character_id: Column) -> Column:
    """True when the id has a non-empty second ``_`` token (NULL-safe)."""
    return F.coalesce(F.split_part(character_id, F.lit("_"), F.lit(2)) != F.lit(""), F.lit(False))
