"""Employers behind differently spelled company names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.text import is_blank
from offerlens.operators.stats import rows


def letters_and_digits(name: str) -> str:
    """A name without case, accents, spaces and signs; compatible characters count as the same."""
    return "".join(c for c in unicodedata.normalize("NFKD", name) if c.isalpha() or c.isdecimal()).lower()


@F.pandas_udf(T.StringType())
def employer_key(names: pd.Series) -> pd.Series:
    return names.map(letters_and_digits)


def employer_registry(facts: DataFrame) -> DataFrame:
    """One common name for all spellings of an employer, with the offers of the spelling and the employer.

    The most frequent spelling gives the name; the smallest of several wins. Spark cannot decompose
    Unicode text, so that runs in Python, on each distinct name once. A name of signs only stands
    for itself.
    """
    named = facts.where(~is_blank("company_name")).groupBy("company_name").agg(rows().alias("nb_offres"))
    key = F.col("key")
    keyed = named.withColumn("key", employer_key("company_name")).withColumn(
        "key", F.struct(key, F.when(key == "", F.col("company_name")))
    )
    employers = keyed.groupBy("key").agg(
        F.min(F.struct(-F.col("nb_offres"), "company_name")).getField("company_name").alias("employer_name"),
        F.sum("nb_offres").alias("employer_offres"),
    )
    return keyed.join(employers, "key").select("company_name", "employer_name", "nb_offres", "employer_offres")
