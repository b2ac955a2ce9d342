"""Small aggregate and arithmetic helpers shared by the reports.

Percentages multiply by 100 before dividing and stay double; ``round`` sends halves away from
zero. ``try_divide`` gives null instead of failing on an empty denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part * 100 / whole`` rounded to ``digits`` places; null when ``whole`` is 0 or null."""
    return F.round(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), digits)


def exact_median(c: Column | str) -> Column:
    """Exact median of the non-null values (mean of the two middle ones), null if none."""
    return F.median(c)


def rounded_median(c: Column | str, digits: int = 0) -> Column:
    return F.round(exact_median(c), digits)


def count_true(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def rows() -> Column:
    return F.count(F.lit(1)).cast("long")


def not_blank(c: Column | str) -> Column:
    """Neither null nor '' (comparison with '' already drops nulls)."""
    c = F.col(c) if isinstance(c, str) else c
    return c != F.lit("")
