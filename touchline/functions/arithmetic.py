"""Exact arithmetic used by the marts.

Quotients of integer counts are computed in decimal, rounded half away from zero
to a fixed scale, so that results do not depend on floating point and match any
engine that implements SQL decimal semantics.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the per-game and win-rate features.
FEATURE_TYPE = "decimal(18,6)"


def ratio(numerator: Column, denominator: Column, scale: int = 6) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or the denominator is zero.  Both operands are
    integers; they are cast to ``decimal(19,0)``, which holds every ``bigint`` and leaves the
    quotient 18 places or more, so that it is rounded once only.
    """
    num = numerator.cast("decimal(19,0)")
    den = denominator.cast("decimal(19,0)")
    quotient = F.try_divide(num, F.nullif(den, F.lit(0).cast("decimal(19,0)")))
    return F.round(quotient, scale)


def feature_ratio(numerator: Column, denominator: Column) -> Column:
    """A 6-place ratio that defaults to 0 when undefined (unknown team, NULL input, zero games)."""
    return F.coalesce(ratio(numerator, denominator, 6), F.lit(0)).cast(FEATURE_TYPE)


def dec(value: str) -> Column:
    """A decimal literal, exact (never via a binary float)."""
    return F.lit(Decimal(value))


def clamp(value: Column, low: int, high: int) -> Column:
    """Bound ``value`` to ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))
