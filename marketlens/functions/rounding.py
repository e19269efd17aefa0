"""Exact rounding of ratios, half away from zero.

Report figures are rounded once, last, from exact values. Averages of integer
counts and ratios of money amounts are rationals ``n / d``; rounding them through a
double can flip a half-way case (``round(1.005, 2)``), and Spark's decimal division
rounds the quotient at six places before any later ``round``. Instead we compute,
with wide integers,

    sign(n / d) * floor((2 * |n| * 10^k + |d|) / (2 * |d|)) / 10^k

which is the correctly rounded value of ``n / d`` at ``k`` places. The floor of a
quotient of non-negative integers is taken as ``(a - a mod b) / b``, an exact
division. Everything stays inside JVM expressions (no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _unscaled(col: Column, scale: int) -> Column:
    """An exact decimal or integral column as an integer count of 10^-scale units."""
    if scale:
        col = col * F.lit(10**scale)
    return col.cast(_WIDE)


def exact_round(
    numerator: Column,
    denominator: Column,
    places: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    multiplier: int = 1,
) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero, as a double.

    ``numerator`` and ``denominator`` must be exact columns (integers or decimals)
    whose values are whole multiples of ``10^-num_scale`` and ``10^-den_scale``; money
    columns have scale 2. NULL when either side is NULL or the denominator is 0.
    """
    n = _unscaled(numerator, num_scale)
    d = _unscaled(denominator, den_scale)
    # value = multiplier * n / d * 10^(den_scale - num_scale); shift by 10^places too.
    exponent = places + den_scale - num_scale
    top = F.abs(n) * F.lit(multiplier)
    bottom = F.abs(d)
    if exponent >= 0:
        top = top * F.lit(10**exponent)
    else:
        bottom = bottom * F.lit(10 ** (-exponent))
    a = (F.lit(2) * top + bottom).cast(_WIDE)
    b = (F.lit(2) * bottom).cast(_WIDE)
    quotient = ((a - F.pmod(a, b)) / b).cast(_WIDE)
    signed = F.signum(n) * F.signum(d) * quotient
    value = signed.cast("double") / F.lit(float(10**places))
    return F.when(d != 0, value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ratio as a double; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def money(col: Column) -> Column:
    """An exact decimal sum of money (2 decimals) handed out as a double."""
    return col.cast("double")
