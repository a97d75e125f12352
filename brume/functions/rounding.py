"""Exact rounded means.

Report means are rounded half away from zero (as SQL ``ROUND`` on numerics).
Averaging doubles and rounding the result can land on the wrong side of a
tie, so means are computed from integer sums: values become long counts of
their last decimal place, are summed exactly, and the rounded quotient is
taken with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_units(value: Column, decimals: int) -> Column:
    """A value with ``decimals`` decimals as a long count of its last decimal place."""
    return F.round(value * F.lit(10 ** decimals)).cast("long")


def _floor_div(a: Column, b: Column) -> Column:
    """Integer floor division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def mean_of_units(units_sum: Column, count: Column, unit_decimals: int, out_decimals: int) -> Column:
    """Mean of values given as long units of ``10**-unit_decimals``, rounded to ``out_decimals``.

    Rounds half away from zero; null when ``count`` is 0. The quotient is
    ``units_sum * 10**(out - unit) / count`` in whole output units, computed
    with long arithmetic only.
    """
    up = out_decimals - unit_decimals
    numerator = F.abs(units_sum).cast("long") * F.lit(10 ** max(up, 0))
    denom = count.cast("long") * F.lit(10 ** max(-up, 0))
    q = _floor_div(numerator * 2 + denom, denom * 2)
    signed = F.when(units_sum < 0, -q).otherwise(q)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10 ** out_decimals)))
