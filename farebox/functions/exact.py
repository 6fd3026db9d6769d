"""Exact money and ratio arithmetic.

Trip amounts are delivered as doubles. Summing doubles is inexact and depends
on the order of addition, so the same data could give different answers on
different cluster layouts. Instead each value is summed as the decimal number
it stands for. NaN, infinite and huge values have no such decimal; they are
summed as doubles beside it, so a NaN makes the sum of its own group NaN and
leaves all others right. Averages are divided and rounded half away from zero
in integer arithmetic, so no intermediate rounding can move a result across a
boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


_PLACES = 12
_EXACT = f"decimal(28,{_PLACES})"
_LARGEST = 1e15


def _sums(col: Column | str) -> tuple[Column, Column]:
    """The decimal sum of ordinary values and the double sum of all others; NULL where there are none."""
    c = F.col(col) if isinstance(col, str) else col
    ordinary = F.abs(c) < _LARGEST
    return F.sum(F.when(ordinary, c).cast(_EXACT)), F.sum(F.when(~ordinary, c))


def exact_sum(col: Column | str) -> Column:
    """Aggregate: the sum of a column of doubles, exact to 12 decimals, as the nearest double."""
    exact, other = _sums(col)
    exact = exact.cast("double")
    return F.when(other.isNull(), exact).otherwise(other + F.coalesce(exact, F.lit(0.0)))


def exact_average(col: Column | str, count: Column, places: int = 2) -> Column:
    """Aggregate: the exact sum over the aggregate ``count``, rounded half away from zero."""
    exact, other = _sums(col)
    whole = exact * F.lit(Decimal(10**_PLACES))
    count_in_units = count.cast("decimal(20,0)") * F.lit(Decimal(10 ** (_PLACES - places)))
    everything = other + F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.when(other.isNull(), rounded_ratio(whole, count_in_units, places)).otherwise(F.round(everything / count, places))


def rounded_ratio(numerator_units: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    ``numerator_units`` is the numerator in ``10**-places`` units,
    ``denominator`` a positive count. The quotient in units
    is ``floor((2|a| + n) / 2n)`` with the sign of ``a``, computed on
    decimal(38,0) so it is exact for any realistic sum. A zero or NULL
    denominator gives NULL.
    """
    a = F.abs(numerator_units).cast(_WIDE)
    n = denominator.cast(_WIDE)
    x = a * F.lit(2) + n
    y = n * F.lit(2)
    quotient = ((x - F.pmod(x, y)) / y).cast("long")
    signed = F.when(numerator_units < 0, -quotient).otherwise(quotient)
    return F.when(denominator > 0, signed / F.lit(10**places)).cast("double")
