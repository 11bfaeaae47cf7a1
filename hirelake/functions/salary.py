"""Salary expressions.

Two midpoints exist. The strict midpoint (staging) needs both bounds and is rounded to a
whole number; the fallback midpoint (legacy enrichment) uses whichever bound is present
and is not rounded. ``F.round`` rounds halves away from zero, which is the report rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions import as_col


def round_half_away(x) -> Column:
    """Round to a whole number, halves away from zero; the result stays a double."""
    return F.round(as_col(x), 0)


def strict_midpoint(lo, hi) -> Column:
    """``round((lo + hi) / 2)``; NULL when either bound is NULL."""
    return round_half_away((as_col(lo) + as_col(hi)) / F.lit(2.0))


def fallback_midpoint(lo, hi) -> Column:
    """Mean of the bounds, using the present one for both when one is NULL; not rounded."""
    lo, hi = as_col(lo), as_col(hi)
    return (F.coalesce(lo, hi) + F.coalesce(hi, lo)) / F.lit(2.0)


def salary_missing(lo, hi) -> Column:
    """True when either bound is NULL."""
    return as_col(lo).isNull() | as_col(hi).isNull()


def salary_fixed(lo, hi) -> Column:
    """True when both bounds are present and equal; never NULL."""
    return F.coalesce(as_col(lo) == as_col(hi), F.lit(False))


def salary_band_low(x, width: float = 5000.0) -> Column:
    """Lower edge of the fixed-width band holding ``x``."""
    return F.floor(as_col(x) / F.lit(width)).cast("double") * F.lit(float(width))
