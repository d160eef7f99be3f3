"""Exact rounding of ratios.

Reports round means and percentages to a few places with halves away from
zero.  Rounding a floating-point quotient can land on the wrong side of a
half (1.005 is stored as 1.00499...), and Spark's decimal division rounds
once to its own scale before a second rounding.  When numerator and
denominator are exact (integer counts, or decimal money), the rounded value
is computed in integer arithmetic instead:

    round(n / d, p) = sign(n * d) * ((2 * |n| * 10^p + |d|) div (2 * |d|)) / 10^p

and only the final result is turned into a double.  A zero or NULL
denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT38 = T.DecimalType(38, 0)


def _unscaled(c: Column, scale: int) -> Column:
    """``c * 10^scale`` as an exact integral decimal."""
    return (c * F.lit(10**scale)).cast(_INT38)


def rounded_ratio(numer: Column, denom: Column, places: int, scale: int = 0) -> Column:
    """``round(numer / denom, places)`` with halves away from zero, as a double.

    ``numer`` and ``denom`` must be exact: integers, or decimals with at most
    ``scale`` fractional digits (``scale=2`` for money).  Both are lifted to
    integers by ``10^scale`` first, which leaves the quotient unchanged.
    """
    n = _unscaled(numer, scale)
    d = _unscaled(denom, scale)
    m = F.lit(10**places).cast(_INT38)
    abs_d = F.abs(d)
    a = (F.abs(n) * m * 2 + abs_d).cast(_INT38)
    b = (abs_d * 2).cast(_INT38)
    # a - (a mod b) is a multiple of b, so the decimal quotient is an exact integer.
    q = ((a - F.pmod(a, b)) / b).cast(_INT38)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def percent(part: Column, whole: Column, places: int = 2, scale: int = 0) -> Column:
    """``round(100 * part / whole, places)``, exact; NULL when ``whole`` is 0."""
    return rounded_ratio(part * F.lit(100), whole, places, scale)


def float_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``round(100 * part / whole, places)`` for floating-point measures; NULL on 0."""
    return F.round(F.lit(100.0) * F.try_divide(part, F.when(whole != 0, whole)), places)
