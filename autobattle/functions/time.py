"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds column."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_millis(text: str) -> int:
    """Epoch milliseconds of an ISO date-time read as UTC wall-clock time."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)
