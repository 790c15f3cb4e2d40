"""Half-to-even rounding that matches NumPy on doubles and is exact on ratios.

Spark's ``round`` rounds halves up and ``bround`` rounds the decimal expansion of the
double, so both disagree with ``numpy.round`` on values such as 1.015. ``round2`` uses the
NumPy recipe, ``rint(x * 100) / 100``.

Means of money and counts are ratios of an exact decimal sum and a count. Dividing in
floating point (or in a decimal of limited scale) and then rounding can land on the wrong
side of a half cent for large groups, so ``round_ratio_half_even`` rounds the ratio with
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round a double to two places, halves to even, exactly as NumPy does."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def round_ratio_half_even(numerator: Column, denominator: Column, places: int = 2, scale: int = 6) -> Column:
    """``numerator / denominator`` rounded half to even at ``places`` decimals, as a double.

    ``numerator`` is an exact decimal (or integer) with at most ``scale`` fraction digits and
    ``denominator`` a positive count. The ratio is brought to integers
    ``N = numerator * 10**scale`` and ``D = denominator * 10**(scale - places)``; then
    ``q = N div D`` with the remainder deciding the rounding.
    """
    big = "decimal(38,0)"
    n = (numerator.cast(f"decimal(38,{scale})") * F.lit(10**scale).cast(big)).cast(big)
    d = (denominator.cast(big) * F.lit(10 ** (scale - places)).cast(big)).cast(big)
    zero = F.lit(0).cast(big)
    # Floor division that also works for negative numerators; the decimal quotient may
    # lose digits, so pull q back until the remainder lies in 0 <= r < d.
    q = F.floor(n / d).cast(big)
    r = (n - q * d).cast(big)
    q = F.when(r < zero, q - 1).when(r >= d, q + 1).otherwise(q).cast(big)
    r = (n - q * d).cast(big)
    twice = (r * 2).cast(big)
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2).cast(big)) == 1))
    rounded = F.when(up, q + 1).otherwise(q).cast(big)
    return (rounded.cast("double") / F.lit(float(10**places)))
