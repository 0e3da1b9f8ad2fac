"""Decimal money arithmetic with half-up rounding.

Money stays `decimal` end to end; a double only appears for ratios, computed
from decimal sums and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c: Column | str, scale: int, precision: int = 18) -> Column:
    """Round a decimal half-up to `scale` places as decimal(precision, scale).

    A value too large for that type is NULL, so one wrong line doesn't stop a load.
    """
    return F.round(_col(c), scale).try_cast(f"decimal({precision},{scale})")


def money(c: Column | str) -> Column:
    """Half-up to cents as decimal(18,2)."""
    return half_up(c, 2)


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def ratio(numerator: Column | str, denominator: Column | str, scale: int, factor: int = 1) -> Column:
    """`factor` x numerator / denominator, half-up to `scale` places, as a double.

    NULL when the denominator is 0 or NULL. The quotient is rounded once, by whole-number division
    of twice the numerator plus the denominator by twice the denominator.
    """
    num = _col(numerator).cast("decimal(28,6)")
    den = _col(denominator).cast("decimal(28,6)")
    top = F.abs(num) * F.lit(factor * 10**scale)
    halves = F.call_function("div", top * 2 + F.abs(den), F.nullif(F.abs(den) * 2, F.lit(0)))
    return F.signum(num) * F.signum(den) * halves / F.lit(float(10**scale))


def pct(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """100 x numerator / denominator, half-up to `scale` places, as a double.

    NULL when the denominator is 0 or NULL.
    """
    return ratio(numerator, denominator, scale, factor=100)
