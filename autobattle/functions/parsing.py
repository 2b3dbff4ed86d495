"""Strict typed reads of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A finite decimal number: 8, 8.0, .5, 8e0.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strict_int(text: Column) -> Column:
    """The text as INT when it is a base-10 integer in range, else NULL."""
    return F.when(F.regexp_like(text, F.lit(INTEGER_TEXT)), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """The text as a finite DOUBLE when it is a decimal number, else NULL."""
    value = F.when(F.regexp_like(text, F.lit(DECIMAL_TEXT)), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def strip_spaces(text: Column) -> Column:
    """Remove surrounding ASCII whitespace."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
