"""Printed forms of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp's splitting constant for doubles (2^27 + 1).
_SPLITTER = 134217729.0


def _scaled_exact(x: Column, scale: float) -> tuple[Column, Column]:
    """``x * scale`` as an unevaluated sum ``p + err`` that is exact.

    Dekker's product: ``x`` is split into halves of at most 26 bits, so each
    partial product with a ``scale`` below 2^27 is exact in double arithmetic.
    """
    p = x * F.lit(scale)
    t = F.lit(_SPLITTER) * x
    hi = t - (t - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    return p, err


def fixed_decimals(x: Column, places: int = 5) -> Column:
    """``x`` with exactly ``places`` decimals, rounded half away from zero from
    its exact binary value (1.015625 gives 1.01563; 3.333335, stored just below,
    gives 3.33333).

    Java's ``%.5f`` rounds the shortest decimal form instead, which differs at
    such near-ties, so the rounding is done here exactly: the scaled value is
    split into a double and its exact error, and the half-way test compares
    the fraction with the error without rounding.
    """
    scale = float(10**places)
    a = F.abs(x)
    p, err = _scaled_exact(a, scale)
    q = F.floor(p)
    r = p - q
    # r - 0.5 is exact for r in [0.25, 1); below 0.25 the tiny error cannot
    # reach one half.
    up = (r >= F.lit(0.25)) & ((r - F.lit(0.5)) >= -err)
    n = (q + F.when(up, 1).otherwise(0)).cast("long")
    whole = F.floor(n / F.lit(10**places)).cast("long").cast("string")
    frac = F.lpad(F.pmod(n, F.lit(10**places)).cast("string"), places, "0")
    sign = F.when((x < 0) & (n > 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, whole, F.lit("."), frac))


def five_places(x: Column) -> Column:
    return fixed_decimals(x, 5)


def format_breakdown_line(character: Column, tier: Column, rarity: Column, avg: Column, weight: Column) -> Column:
    """``character, tier, rarity, average, weight``; NULL when the weight is NULL."""
    return F.when(
        weight.isNotNull(),
        F.concat_ws(", ", character, tier.cast("string"), rarity.cast("string"), five_places(avg), five_places(weight)),
    )
