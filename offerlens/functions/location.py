"""Place columns: city label splitting, department codes.

A place label looks like ``"75 - Paris 8e Arrondissement"``. The part before the first
``" - "`` is the department as sent; the rest is cleaned of ``CEDEX n`` and
``<n>e Arrondissement`` suffixes and title-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.text import title_case, ustrip

SEPARATOR = " - "
CEDEX_PATTERN = r"(?iU)CEDEX\s*\d*"
ARRONDISSEMENT_PATTERN = r"(?iU)\b\d+e?\s+Arrondissement\b"


def clean_city_name(rest: Column) -> Column:
    """City text without CEDEX and arrondissement suffixes, stripped and title-cased."""
    no_cedex = F.regexp_replace(rest, CEDEX_PATTERN, "")
    no_arr = F.regexp_replace(no_cedex, ARRONDISSEMENT_PATTERN, "")
    return title_case(ustrip(no_arr))


def city_columns(city_raw_col: str) -> tuple[Column, Column, Column]:
    """(department_city, city, city_geocode) from a named label column ('' when missing)."""
    raw = F.col(city_raw_col)
    pos = F.instr(raw, SEPARATOR)
    has = pos > 0
    dept = F.when(has, F.substring_index(raw, SEPARATOR, 1))
    rest = F.when(has, F.substring(raw, pos + F.lit(3), F.lit(1 << 30)))
    city = clean_city_name(rest)
    geocode = F.concat(city, F.lit(", "), dept, F.lit(", France"))
    return dept, city, geocode


def _two_digit_prefix(text: Column) -> Column:
    return F.when(
        (F.length(text) >= 2) & F.substring(text, 1, 2).rlike(r"(?U)^\d\d$"), F.substring(text, 1, 2)
    ).otherwise(F.lit(""))


def postal_department(place: Column, strict: bool = False) -> Column:
    """Department from the place struct's postal code, else from its commune code.

    A null struct gives ''. The postal code, stripped of white space, gives its first two
    characters when it has at least two. Otherwise the stripped commune code gives its first
    two characters when both are digits, else ''. By default a null postal code gives
    ``'No'`` (the text of a null turned into a string); ``strict=True`` falls back to the
    commune code instead.
    """
    postal = ustrip(F.coalesce(place.getField("codePostal"), F.lit("")))
    commune = ustrip(F.coalesce(place.getField("commune"), F.lit("")))
    fallback = F.when(F.length(postal) >= 2, F.substring(postal, 1, 2)).otherwise(_two_digit_prefix(commune))
    out = F.when(place.isNull(), F.lit(""))
    if not strict:
        out = out.when(place.getField("codePostal").isNull(), F.lit("No"))
    return out.otherwise(fallback)
