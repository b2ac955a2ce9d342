"""From the nested raw offer table to the 27-column clean offers table.

The steps are staged projections over the deduplicated raw rows: plain fields, employer,
place, department, salary, skills, remote flag and calendar features. Deduplication is the
only shuffle; everything else is narrow and runs inside generated code. The lower-cased
description is computed once in its own projection and reused by the 30 skill tests and
the remote-phrase tests.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.dates import iso_calendar, parse_instant
from offerlens.functions.location import city_columns, postal_department
from offerlens.functions.salary import salary_columns
from offerlens.functions.text import mentions_any, normalize_contract, skills_found, skills_found_bounded
from offerlens.operators.dedup import dedup_offers, first_per_key
from offerlens.schemas import CLEAN_COLUMNS
from offerlens.vocabulary import REMOTE_PHRASES, SKILLS


def project_offer_fields(raw: DataFrame) -> DataFrame:
    """id, title, description and experience_required, copied unchanged."""
    return raw.select(
        "id",
        F.col("intitule").alias("title"),
        "description",
        F.col("experienceExige").alias("experience_required"),
    )


def company_columns(raw: DataFrame) -> list:
    """company_name and company_description, '' when the struct or field is null."""
    return [
        F.coalesce(F.col("entreprise.nom"), F.lit("")).alias("company_name"),
        F.coalesce(F.col("entreprise.description"), F.lit("")).alias("company_description"),
    ]


def location_columns() -> list:
    """city_raw, postal_code ('' when missing) and the coordinates (null when missing)."""
    return [
        F.coalesce(F.col("lieuTravail.libelle"), F.lit("")).alias("city_raw"),
        F.coalesce(F.col("lieuTravail.codePostal"), F.lit("")).alias("postal_code"),
        F.col("lieuTravail.latitude").alias("latitude"),
        F.col("lieuTravail.longitude").alias("longitude"),
    ]


def derive_offer_columns(
    raw: DataFrame,
    keep: Iterable[str] = (),
    strict: bool = False,
    vocabulary: Iterable[str] = SKILLS,
    remote_phrases: Iterable[str] = REMOTE_PHRASES,
) -> DataFrame:
    """All derived clean columns for each raw row, without deduplication.

    ``keep`` names raw columns to carry along (such as ``ingest_seq``). ``strict`` switches
    the three corrected rules: annual salaries are never multiplied, skills need word
    boundaries, and a null postal code falls back to the commune code.
    """
    keep = list(keep)
    vocabulary = list(vocabulary)
    remote_phrases = list(remote_phrases)
    stage1 = raw.select(
        *keep,
        "id",
        F.col("intitule").alias("title"),
        "description",
        parse_instant(F.col("dateCreation")).alias("date_creation"),
        *company_columns(raw),
        normalize_contract(F.col("typeContrat")).alias("contract_type"),
        F.col("experienceExige").alias("experience_required"),
        *location_columns(),
        postal_department(F.col("lieuTravail"), strict=strict).alias("department_api"),
        F.coalesce(F.col("salaire.libelle"), F.lit("")).alias("salary_label"),
        F.lower(F.col("description")).alias("_text"),
    )
    dept_city, city, geocode = city_columns("city_raw")
    smin, smax, smid = salary_columns(F.col("salary_label"), strict=strict)
    skills = (skills_found_bounded if strict else skills_found)(F.col("_text"), vocabulary)
    stage2 = stage1.select(
        "*",
        dept_city.alias("department_city"),
        city.alias("city"),
        geocode.alias("city_geocode"),
        smin.alias("salary_min"),
        smax.alias("salary_max"),
        smid.alias("salary_median"),
        skills.alias("skills"),
        mentions_any(F.col("_text"), remote_phrases).alias("is_remote"),
    )
    year, week, month = iso_calendar(F.col("date_creation"))
    return stage2.select(
        *keep,
        *[
            F.coalesce(F.col("department_city"), F.col("department_api")).alias("department")
            if c == "department"
            else F.size("skills").cast("long").alias("skills_count")
            if c == "skills_count"
            else year.alias("year")
            if c == "year"
            else week.alias("week")
            if c == "week"
            else month.alias("month")
            if c == "month"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ],
    )


def first_arrivals_with(raw: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    """Clean ``columns`` plus raw ``extra`` columns of the first arrival of each id."""
    derived = derive_offer_columns(raw, keep=["ingest_seq", *extra])
    return first_per_key(derived, ["id"], [F.col("ingest_seq").asc()]).select(*columns, *extra)


def clean_offers(raw: DataFrame, strict: bool = False, rules_before_shuffle: bool = True) -> DataFrame:
    """The 27-column clean offers table: first arrival per id with every field rule applied.

    The rules are row-wise, so they give the same rows before or after deduplication.
    Before the shuffle, they run on the map side and the deduplication shuffle carries only
    the columns the consumer uses: a report on salaries or skills shuffles a few short
    values per offer instead of its description text, which is most of the bytes of an
    offer. A consumer that keeps ``description`` (the stored clean table) shuffles the text
    either way and passes ``False``, so that the rules run on first arrivals only.
    """
    if not rules_before_shuffle:
        return derive_offer_columns(dedup_offers(raw), strict=strict)
    derived = derive_offer_columns(raw, keep=["ingest_seq"], strict=strict)
    return first_per_key(derived, ["id"], [F.col("ingest_seq").asc()]).select(*CLEAN_COLUMNS)
