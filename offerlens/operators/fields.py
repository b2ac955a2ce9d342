"""Per-arrival views of single cleaning rules.

Each function shows one rule's output for every received row, keyed by ``ingest_seq``. Rows
equal in ``ingest_seq`` are full copies, so one row of each key is kept, chosen on the map side
before the shuffle; no text is hashed or compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.dates import iso_calendar, parse_instant
from offerlens.functions.location import city_columns, postal_department
from offerlens.functions.salary import salary_columns
from offerlens.operators.dedup import first_per_key
from offerlens.functions.text import mentions_any, normalize_contract as _normalize, skills_found, skills_found_bounded


def _per_arrival(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["ingest_seq"], [F.col("ingest_seq").asc()])


def project_offer_fields(raw: DataFrame) -> DataFrame:
    return _per_arrival(raw.select(
        "ingest_seq", "id", F.col("intitule").alias("title"), "description",
        F.col("experienceExige").alias("experience_required"),
    ))


def extract_company(raw: DataFrame) -> DataFrame:
    return _per_arrival(raw.select(
        "ingest_seq",
        F.coalesce(F.col("entreprise.nom"), F.lit("")).alias("company_name"),
        F.coalesce(F.col("entreprise.description"), F.lit("")).alias("company_description"),
    ))


def extract_location(raw: DataFrame) -> DataFrame:
    return _per_arrival(raw.select(
        "ingest_seq",
        F.coalesce(F.col("lieuTravail.libelle"), F.lit("")).alias("city_raw"),
        F.coalesce(F.col("lieuTravail.codePostal"), F.lit("")).alias("postal_code"),
        F.col("lieuTravail.latitude").alias("latitude"),
        F.col("lieuTravail.longitude").alias("longitude"),
    ))


def normalize_contract(raw: DataFrame) -> DataFrame:
    return _per_arrival(raw.select("ingest_seq", _normalize(F.col("typeContrat")).alias("contract_type")))


def clean_city(raw: DataFrame) -> DataFrame:
    base = raw.select("ingest_seq", F.coalesce(F.col("lieuTravail.libelle"), F.lit("")).alias("city_raw"))
    dept, city, geocode = city_columns("city_raw")
    return _per_arrival(base.select(
        "ingest_seq", "city_raw", dept.alias("department_city"), city.alias("city"),
        geocode.alias("city_geocode"),
    ))


def extract_department(raw: DataFrame, strict: bool = False) -> DataFrame:
    return _per_arrival(raw.select(
        "ingest_seq", postal_department(F.col("lieuTravail"), strict=strict).alias("department_api")
    ))


def resolve_department(raw: DataFrame) -> DataFrame:
    base = raw.select(
        "ingest_seq",
        F.coalesce(F.col("lieuTravail.libelle"), F.lit("")).alias("city_raw"),
        postal_department(F.col("lieuTravail")).alias("department_api"),
    )
    dept, _, _ = city_columns("city_raw")
    return _per_arrival(base.select(
        "ingest_seq", dept.alias("department_city"), "department_api",
        F.coalesce(dept, F.col("department_api")).alias("department"),
    ))


def parse_salary(raw: DataFrame, strict: bool = False) -> DataFrame:
    base = raw.select("ingest_seq", F.coalesce(F.col("salaire.libelle"), F.lit("")).alias("salary_label"))
    lo, hi, mid = salary_columns(F.col("salary_label"), strict=strict)
    return _per_arrival(base.select(
        "ingest_seq", "salary_label", lo.alias("salary_min"), hi.alias("salary_max"),
        mid.alias("salary_median"),
    ))


def extract_skills(raw: DataFrame, bounded: bool = False) -> DataFrame:
    base = raw.select("ingest_seq", F.lower(F.col("description")).alias("_text"))
    found = (skills_found_bounded if bounded else skills_found)(F.col("_text"))
    skills = base.select("ingest_seq", found.alias("skills"))
    return _per_arrival(skills.select("ingest_seq", "skills", F.size("skills").cast("long").alias("skills_count")))


def detect_remote(raw: DataFrame) -> DataFrame:
    return _per_arrival(raw.select(
        "ingest_seq", mentions_any(F.lower(F.col("description"))).alias("is_remote")
    ))


def parse_creation_date(raw: DataFrame) -> DataFrame:
    return _per_arrival(raw.select("ingest_seq", parse_instant(F.col("dateCreation")).alias("date_creation")))


def calendar_features(raw: DataFrame) -> DataFrame:
    year, week, month = iso_calendar(parse_instant(F.col("dateCreation")))
    return _per_arrival(raw.select("ingest_seq", year.alias("year"), week.alias("week"), month.alias("month")))
