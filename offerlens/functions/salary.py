"""Salary label parsing as column expressions.

A label such as ``Mensuel de 2500.0 Euros à 3000.0 Euros sur 12.0 mois`` becomes annual
minimum, maximum and midpoint amounts:

1. a null or blank label gives three nulls;
2. no-break spaces become spaces, ``€`` is removed, ``,`` becomes ``.``, and the text is
   lower-cased;
3. every run of ASCII digits, optionally with a decimal part, is an amount; only amounts
   above 100 are kept, and none kept gives nulls;
4. the minimum is the first kept amount, the maximum the second (or the first again);
5. both are multiplied by 12 when the text mentions ``mensuel`` or ``mois``, or when the
   minimum is below 15,000 (assumed monthly);
6. the midpoint is their mean; all three are nulled when it lies outside [15,000, 300,000].

Step 5 also multiplies annual labels ending in ``sur 12 mois``. ``strict=True`` never
multiplies a label that contains ``annuel``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.text import is_blank
from offerlens.vocabulary import SALARY_AMOUNT_FLOOR, SALARY_MAX_ANNUAL, SALARY_MIN_ANNUAL


def normalized_label(label: Column) -> Column:
    """Label with no-break spaces as spaces, no euro sign, decimal commas as points, lower-cased."""
    text = F.translate(label, "\u00a0,", " .")
    return F.lower(F.replace(text, F.lit("€"), F.lit("")))


def salary_amounts(norm: Column, floor: float = SALARY_AMOUNT_FLOOR) -> Column:
    """Numbers of a normalised label that are above ``floor``, in text order."""
    numbers = F.regexp_extract_all(norm, F.lit(r"[0-9]+(?:\.[0-9]+)?"), 0)
    return F.filter(F.transform(numbers, lambda x: x.cast("double")), lambda x: x > F.lit(floor))


def salary_columns(
    label: Column,
    strict: bool = False,
    lower_bound: float = SALARY_MIN_ANNUAL,
    upper_bound: float = SALARY_MAX_ANNUAL,
    floor: float = SALARY_AMOUNT_FLOOR,
) -> tuple[Column, Column, Column]:
    """Annual (min, max, midpoint) salary expressions for a label column.

    The normalised text and the amount list are built once and reused by the three outputs;
    Catalyst shares common subexpressions within one projection.
    """
    norm = normalized_label(label)
    amounts = salary_amounts(norm, floor)
    first = F.get(amounts, 0)
    second = F.coalesce(F.get(amounts, 1), first)
    monthly = norm.contains("mensuel") | norm.contains("mois") | (first < F.lit(lower_bound))
    if strict:
        monthly = monthly & ~norm.contains("annuel")
    factor = F.when(monthly, F.lit(12.0)).otherwise(F.lit(1.0))
    lo = first * factor
    hi = second * factor
    mid = (lo + hi) / F.lit(2.0)
    keep = (~is_blank(label)) & mid.between(F.lit(lower_bound), F.lit(upper_bound))
    return (
        F.when(keep, lo),
        F.when(keep, hi),
        F.when(keep, mid),
    )
