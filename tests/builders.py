"""Small raw offer rows built by the tests. All content is invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlens.schemas import RAW

PLACES = {
    0: ("75 - Paris 8e Arrondissement", "75008", None),
    1: ("69 - Lyon 1er Arrondissement", "69001", None),
    2: ("92 - NANTERRE CEDEX 3", "92000", None),
    3: ("13 - AIX-EN-PROVENCE", "13100", None),
    4: ("59 - VILLENEUVE D'ASCQ", "59650", None),
    5: ("972 - Fort-de-France", "97200", None),
    6: ("2A - AJACCIO", "20000", None),
    7: ("75 - PARIS 08", None, None),
    8: ("78 - Vélizy - Villacoublay", "78140", None),
    9: ("75 - CEDEX 12", "75012", None),
    10: ("France", None, None),
    11: ("Ile-de-France", None, "75056"),
    12: ("", "", "69381"),
}


def place(case: int | None, lat: float | None = None, lon: float | None = None):
    if case is None or case == 13:
        return None
    label, postal, commune = PLACES[case]
    return (label, postal, commune, lat, lon)


def offer(seq: int, oid: str | None, description: str | None = None, date: str | None = None,
          contract: str | None = None, place_case: int | None = None, salary: str | None = None,
          title: str | None = "Data Engineer", company: str | None = "Acme", experience: str | None = "E",
          updated: str | None = None, collected: dt.datetime | None = None, run_id: int = 1,
          lat: float | None = None, lon: float | None = None) -> tuple:
    return (
        oid, title, description, date, updated,
        None if company is None else (company, None),
        contract, None, experience,
        place(place_case, lat, lon),
        None if salary is None else (salary, None),
        None, None, seq,
        collected or dt.datetime(2026, 3, 25, 8, 0, 0), run_id,
    )


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW)


def end_to_end_rows() -> list[tuple]:
    """Six arrivals of five offers; the fourth repeats offer A and must be dropped."""
    t = "T08:00:00.000Z"
    return [
        offer(1, "A", "Python et PostgreSQL, télétravail", "2026-03-16" + t, "CDI", 0, "Annuel de 40000 Euros à 50000 Euros"),
        offer(2, "B", "SQL et Git", "2026-03-18" + t, " cdi ", 0, "Mensuel de 2500.0 Euros à 3000.0 Euros sur 12.0 mois"),
        offer(3, "C", "Transformation digitale, mode hybride", "2025-12-29" + t, "CDD", 1,
              "Annuel de 45000.0 Euros à 65000.0 Euros sur 12.0 mois"),
        offer(4, "A", "Kafka", "2026-03-19" + t, "LIB", 2, None),
        offer(5, "D", None, None, None, 10, None),
        offer(6, "E", "SQL", "2026-03-23" + t, "MIS", 13, "2500 €"),
    ]
