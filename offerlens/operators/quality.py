"""Checks on received offers: field completeness, validation, place consistency, versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.dates import parse_instant
from offerlens.functions.text import ustrip
from offerlens.operators.dedup import dedup_offers, first_per_key

# Raw fields read by the cleaning rules, as nested paths.
CHECKED_FIELDS = (
    "id", "intitule", "description", "dateCreation", "dateActualisation", "entreprise.nom",
    "entreprise.description", "typeContrat", "experienceExige", "lieuTravail.libelle",
    "lieuTravail.codePostal", "lieuTravail.commune", "lieuTravail.latitude",
    "lieuTravail.longitude", "salaire.libelle",
)


def _field_type(schema: T.StructType, path: str) -> T.DataType:
    dtype: T.DataType = schema
    for part in path.split("."):
        dtype = dtype[part].dataType
    return dtype


def raw_field_completeness(raw: DataFrame, fields=CHECKED_FIELDS) -> DataFrame:
    """Per field path: rows, null values (a null parent struct included) and blank texts.

    Each arrival is reduced to one null flag and one blank flag per field before the
    per-arrival ``distinct``, so the long texts never enter a shuffle.
    """
    flags = [F.col("ingest_seq")]
    for i, path in enumerate(fields):
        c = F.col(path)
        flags.append(c.isNull().alias(f"n{i}"))
        if isinstance(_field_type(raw.schema, path), T.StringType):
            flags.append(F.coalesce(ustrip(c) == "", F.lit(False)).alias(f"b{i}"))
        else:
            flags.append(F.lit(False).alias(f"b{i}"))
    per_arrival = raw.select(*flags).distinct()
    totals = per_arrival.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        *[F.count_if(F.col(f"n{i}")).cast("long").alias(f"n{i}") for i in range(len(fields))],
        *[F.count_if(F.col(f"b{i}")).cast("long").alias(f"b{i}") for i in range(len(fields))],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(path).alias("field"), F.col(f"n{i}").alias("null_rows"), F.col(f"b{i}").alias("blank_rows"))
        for i, path in enumerate(fields)
    ])).alias("s")
    return totals.select("total", stacked).select(
        "s.field", F.col("total").alias("total_rows"), "s.null_rows", "s.blank_rows"
    )


def quarantine_reason() -> Column:
    """``null_id``, ``bad_date`` (missing or unreadable creation date), or null for a valid row."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(parse_instant(F.col("dateCreation")).isNull(), F.lit("bad_date"))
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Per arrival: ``ingest_seq, id, reason``."""
    return raw.select("ingest_seq", "id", quarantine_reason().alias("reason")).distinct()


def latest_offer_version(raw: DataFrame) -> DataFrame:
    """Most recently updated copy of each offer (latest ``dateActualisation``, then latest arrival).

    Unreadable update times rank below every instant. Null ids are left out.
    """
    versions = raw.filter(F.col("id").isNotNull()).select(
        "id", "ingest_seq",
        parse_instant(F.col("dateActualisation")).alias("date_actualisation"),
        "intitule",
        F.col("salaire.libelle").alias("salary_label"),
    )
    latest = first_per_key(
        versions, ["id"], [F.col("date_actualisation").desc_nulls_last(), F.col("ingest_seq").desc()]
    )
    return latest.select("id", "ingest_seq", "date_actualisation", "intitule", "salary_label")


def commune_enrichment(raw: DataFrame, communes: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Attach the reference commune of each offer and fill missing coordinates from it.

    ``keep`` adds columns taken from the raw row of the offer.

    ``communes`` is a fixed reference list; the planner broadcasts it when its measured
    size is under the broadcast threshold and uses a shuffle join otherwise.
    """
    offers = dedup_offers(raw).filter(F.col("id").isNotNull()).select(
        "id",
        F.col("lieuTravail.commune").alias("commune_code"),
        F.col("lieuTravail.latitude").alias("_lat"),
        F.col("lieuTravail.longitude").alias("_lon"),
        *keep,
    )
    ref = communes.select(
        F.col("commune_code").alias("_code"), F.col("name").alias("commune_name"), "department_code",
        F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon"),
    )
    joined = offers.join(ref, F.col("commune_code") == F.col("_code"), "left")
    own = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    matched = F.col("_code").isNotNull()
    return joined.select(
        "id", "commune_code", "commune_name", "department_code",
        F.when(own, F.col("_lat")).when(matched, F.col("_clat")).alias("latitude"),
        F.when(own, F.col("_lon")).when(matched, F.col("_clon")).alias("longitude"),
        F.when(own, F.lit("offer")).when(matched, F.lit("commune")).alias("coords_source"),
        *offers.columns[4:],
    )


def location_consistency(raw: DataFrame, communes: DataFrame) -> DataFrame:
    """Offers whose postal code points to another department than their commune code.

    Corsican department codes ``2A`` and ``2B`` are read as ``20``, like their postal codes.
    """
    offers = dedup_offers(raw).filter(F.col("id").isNotNull()).select(
        "id",
        ustrip(F.col("lieuTravail.codePostal")).alias("postal_code"),
        F.col("lieuTravail.commune").alias("commune_code"),
    ).filter(F.length("postal_code") >= 2)
    ref = communes.select(F.col("commune_code").alias("_code"), "department_code")
    joined = offers.join(ref, F.col("commune_code") == F.col("_code"))
    commune_dept = F.substring("department_code", 1, 2)
    commune_dept = F.when(commune_dept.isin("2A", "2B"), F.lit("20")).otherwise(commune_dept)
    return joined.select(
        "id", "postal_code", "commune_code",
        F.substring("postal_code", 1, 2).alias("postal_department"),
        commune_dept.alias("commune_department"),
    ).filter(F.col("postal_department") != F.col("commune_department"))
