"""Evaluate expensive columns exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Append ``columns`` to ``df``, each computed once per row.

    Catalyst inlines a projected expression into every later filter or
    projection that uses it, so one parse referenced by three conditions
    would run three times.  A one-element generator is a boundary the
    optimizer does not push filters through or inline across, so the
    expressions stay in a single place in the plan.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
