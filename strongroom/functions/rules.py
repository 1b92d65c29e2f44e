"""Rule-based fraud flags, as Column expressions.

The rules read the feed's raw amount, before it is rounded to cents, and keep
SQL's three-valued logic: a NULL country leaves ``is_foreign`` NULL, and
``is_flagged`` NULL where its answer depends on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons, in the order the first matching one is chosen.
REASON_HIGH_FOREIGN = "High value + foreign country"
REASON_HIGH = "High value transaction"
REASON_ELEVATED_FOREIGN = "Elevated foreign transaction"


@dataclass(frozen=True)
class FraudRules:
    """Thresholds of the fraud rules: strict ``>`` comparisons on the raw amount."""

    high: Decimal = Decimal("3000")
    elevated: Decimal = Decimal("1000")
    home_country: str = "USA"

    def is_foreign(self, country: Column) -> Column:
        return country != F.lit(self.home_country)

    def is_high_value(self, amount: Column) -> Column:
        return amount > F.lit(self.high)

    def is_flagged(self, amount: Column, country: Column) -> Column:
        return self.is_high_value(amount) | (self.is_foreign(country) & (amount > F.lit(self.elevated)))

    def reason(self, amount: Column, country: Column) -> Column:
        high = self.is_high_value(amount)
        foreign = self.is_foreign(country)
        return (F.when(high & foreign, F.lit(REASON_HIGH_FOREIGN))
                .when(high, F.lit(REASON_HIGH))
                .when(foreign & (amount > F.lit(self.elevated)), F.lit(REASON_ELEVATED_FOREIGN)))

    def columns(self, amount: str = "amount", country: str = "country") -> dict[str, Column]:
        a, c = F.col(amount), F.col(country)
        return {
            "is_foreign": self.is_foreign(c),
            "is_high_value": self.is_high_value(a),
            "is_flagged": self.is_flagged(a, c),
            "flagged_reason": self.reason(a, c),
        }


DEFAULT_RULES = FraudRules()


def to_cents(amount: Column) -> Column:
    """Round half away from zero to two places, as DECIMAL(12,2)."""
    return F.round(amount, 2).cast("decimal(12,2)")
