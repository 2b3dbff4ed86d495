"""Weight tables of the placement predictor and their column lookups.

A matched unit statistic enters a prediction with effective weight
``W[rarity] * R[rarity] * T[tier]``.  The factors appear in both the
numerator and the denominator of the weighted mean, so they change a unit's
influence but never push a prediction outside the matched averages.
Indexes outside a table give NULL, which leaves that row out of both sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rarity weight W by rarity 0-7 (1 + log8(rarity + 1), to three places).
RARITY_WEIGHTS = (1.000, 1.333, 1.528, 1.667, 1.774, 1.862, 1.936, 2.000)
# Rarity factor R by rarity 0-7.
RARITY_FACTORS = (1.20, 1.15, 1.10, 1.05, 0.98, 0.90, 0.82, 0.75)
# Tier factor T by tier 0-3.
TIER_FACTORS = (0.00, 1.2, 1.1, 0.95)
# Second factor pair: A by rarity 0-7 and B by tier 1-3 (index tier - 1).
ALTERNATE_RARITY_FACTORS = (1.10, 1.08, 1.05, 1.02, 1.00, 0.97, 0.94, 0.90)
ALTERNATE_TIER_FACTORS = (1.0, 0.9, 0.8)


def lookup(values: tuple[float, ...], index: Column) -> Column:
    """``values[index]`` as a DOUBLE column; NULL for NULL or out-of-range indexes."""
    table = F.array(*[F.lit(float(v)) for v in values])
    return F.when((index >= 0) & (index < len(values)), F.get(table, index))


@dataclass(frozen=True)
class Weights:
    """A weight preset: rarity weights, rarity factors and tier factors.

    ``tier_offset`` is subtracted from the tier before the tier lookup.
    """

    rarity_weights: tuple[float, ...] = RARITY_WEIGHTS
    rarity_factors: tuple[float, ...] = RARITY_FACTORS
    tier_factors: tuple[float, ...] = TIER_FACTORS
    tier_offset: int = 0

    def weight(self, rarity: Column) -> Column:
        return lookup(self.rarity_weights, rarity)

    def rarity_factor(self, rarity: Column) -> Column:
        return lookup(self.rarity_factors, rarity)

    def tier_factor(self, tier: Column) -> Column:
        return lookup(self.tier_factors, tier - F.lit(self.tier_offset))

    def effective_weight(self, rarity: Column, tier: Column) -> Column:
        return self.weight(rarity) * self.rarity_factor(rarity) * self.tier_factor(tier)


DEFAULT_WEIGHTS = Weights()
ALTERNATE_WEIGHTS = Weights(
    rarity_factors=ALTERNATE_RARITY_FACTORS,
    tier_factors=ALTERNATE_TIER_FACTORS,
    tier_offset=1,
)
