"""Exact money arithmetic.

Money is held as decimals with two places. Spark rounds a decimal quotient to
its result scale before a later ``round`` applies, which can move a result by a
cent. The helpers here divide in whole units and round once, half away from
zero, so averages, margins and shares are exact however large the sums get.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
AMOUNT = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def _units(c: Column, in_scale: int) -> Column:
    """Integer number of 10**-in_scale units of a decimal or integer column."""
    scaled = c.cast("decimal(38,%d)" % in_scale) * F.lit(10**in_scale)
    return scaled.cast("decimal(38,0)")


def div_half_up(num: Column, den: Column, scale: int = 2, in_scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Both inputs must be integers or decimals with at most ``in_scale`` places.
    The quotient is formed from whole units with an exact remainder, so no
    intermediate rounding happens. A zero or null divisor gives null.
    """
    n = _units(num, in_scale)
    d = _units(den, in_scale)
    k = n * F.lit(10**scale).cast("decimal(38,0)")
    x = F.abs(k) * F.lit(2) + F.abs(d)
    y = F.abs(d) * F.lit(2)
    q = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when(F.signum(k) * F.signum(d) < 0, -q).otherwise(q)
    value = (signed / F.lit(10**scale)).cast("decimal(38,%d)" % scale)
    return F.when(d != 0, value)


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean from a sum and a row count, rounded half up; null for no rows."""
    return div_half_up(total, count, scale)


def pct_half_up(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part * 100 / whole`` rounded half up to ``scale`` places; null at zero."""
    return div_half_up(part * F.lit(100), whole, scale)


def total(c: Column) -> Column:
    """Sum of a money column as ``decimal(38,2)``."""
    return F.sum(c).cast(TOTAL)
