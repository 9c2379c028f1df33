"""Exact decimal literals, rounding and distribution functions as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value, scale: int | None = None) -> Column:
    """An exact decimal literal (``0.06`` stays 0.06, not the nearest double)."""
    d = Decimal(str(value))
    if scale is not None:
        d = d.quantize(Decimal(1).scaleb(-scale))
    return F.lit(d)


def to_dec(col: Column, precision: int = 18, scale: int = 6) -> Column:
    """Cast to a decimal so later arithmetic and half-up rounding are exact."""
    return col.cast(f"decimal({precision},{scale})")


def money(col: Column) -> Column:
    """Round half up to cents, kept as decimal."""
    return F.round(col, 2)


def clip(col: Column, low, high) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))


def erfc(x: Column) -> Column:
    """Complementary error function, Chebyshev fit with fractional error below 1.2e-7.

    Built from column arithmetic so it stays inside generated code.
    """
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    coefficients = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        poly = F.lit(c) + t * poly
    tail = t * F.exp(-z * z + poly)
    return F.when(x >= 0, tail).otherwise(F.lit(2.0) - tail)


def normal_survival(x: Column, mean: Column, sd: Column) -> Column:
    """P(X > x) for X normal with the given mean and standard deviation."""
    return F.lit(0.5) * erfc((x - mean) / (sd * F.lit(2.0 ** 0.5)))


def normal_pdf(x: Column, mean: Column, sd: Column) -> Column:
    z = (x - mean) / sd
    return F.exp(F.lit(-0.5) * z * z) / (sd * F.lit((2 * 3.141592653589793) ** 0.5))


def pct_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """round(100 * num / den, places) half up, exact for cent amounts; null when den is 0.

    ``num`` and ``den`` hold at most two decimals. Both are scaled to whole
    cents and the quotient is rounded with exact integer arithmetic, so a
    value just below a half is never pushed over it by an intermediate rounding.
    """
    scale = 10 ** places
    n = (num * 100).cast("decimal(38,0)")
    d = (den * 100).cast("decimal(38,0)")
    numerator = (F.lit(2 * 100 * scale) * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    denominator = F.nullif((F.lit(2) * F.abs(d)).cast("decimal(38,0)"), F.lit(0))
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(1,0)")
    return ((sign * whole).cast("double") / F.lit(float(scale)))
