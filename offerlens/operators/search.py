"""Keyword search over clean offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import matched_terms
from offerlens.vocabulary import DEFAULT_KEYWORDS


def search_offers(clean: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Offers whose title or description contains any keyword, ignoring case.

    ``keywords`` is split on white space. ``matched_terms`` lists the distinct lower-cased
    terms found, sorted. With no terms there are no rows.
    """
    terms = keywords.split()
    found = matched_terms([F.lower(F.col("title")), F.lower(F.col("description"))], terms)
    return (
        clean.select("id", "title", found.alias("matched_terms"))
        .filter(F.size("matched_terms") > 0)
    )
