"""The offer fact table, the offer-by-skill table, and filters that relate them.

``fact_offer_skills`` is denormalised (it repeats the offer columns it needs), so reports on
skills need no join. Where a filter on one table restricts the other, a left-semi join on
``id`` is used: it keeps each row at most once and ships only the key column of the side
being tested.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.schemas import FACT_OFFER_COLUMNS, FACT_SKILL_COLUMNS


def fact_offers(clean: DataFrame) -> DataFrame:
    """20 columns of the clean offers, one row per offer."""
    return clean.select(*FACT_OFFER_COLUMNS)


def explode_skills(df: DataFrame, *cols: str) -> DataFrame:
    """``cols`` plus one ``skill`` row per element of ``skills``; empty lists give no rows.

    With a plain ``explode`` the optimizer infers a ``size(skills) > 0`` filter and pushes it
    below the projection that computes ``skills``, where it is evaluated a second time with
    the 30 substring tests inlined. ``explode_outer`` followed by a filter on the generated
    column keeps the skill list computed once.
    """
    return df.select(*cols, F.explode_outer("skills").alias("skill")).filter(F.col("skill").isNotNull())


def fact_offer_skills(clean: DataFrame) -> DataFrame:
    """One row per offer and skill; offers without skills give no rows."""
    return explode_skills(clean, *[c for c in FACT_SKILL_COLUMNS if c != "skill"])


def export_fact_offers(facts: DataFrame) -> DataFrame:
    """Fact offers without the skills list, newest first, null dates last, then by id."""
    cols = [c for c in FACT_OFFER_COLUMNS if c != "skills"]
    return facts.select(*cols).orderBy(
        F.col("date_creation").desc_nulls_last(), F.col("id").asc_nulls_last()
    )


def export_fact_offer_skills(skills: DataFrame) -> DataFrame:
    """All offer-by-skill rows by skill, then id (nulls last)."""
    return skills.select(*FACT_SKILL_COLUMNS).orderBy(
        F.col("skill").asc_nulls_last(), F.col("id").asc_nulls_last()
    )


def offers_by_skill(facts: DataFrame, skills: DataFrame, wanted: Iterable[str] = ("spark",)) -> DataFrame:
    """Offers listing at least one of ``wanted`` skills, each offer once."""
    wanted = sorted(set(wanted))
    cols = ["id", "title", "company_name", "department", "skills_count"]
    if not wanted:
        return facts.select(*cols).limit(0)
    hits = skills.filter(F.col("skill").isin(wanted)).select("id")
    return facts.join(hits, on="id", how="left_semi").select(*cols)


def skills_by_offer_filter(
    facts: DataFrame, skills: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Offer-by-skill rows of the offers that satisfy ``condition`` (remote offers by default)."""
    if condition is None:
        condition = F.col("is_remote")
    chosen = facts.filter(condition).select("id")
    return skills.join(chosen, on="id", how="left_semi").select("id", "skill", "department")
