"""Unit cases for each cleaning rule, evaluated by Spark on literal rows."""

import pytest
from pyspark.sql import functions as F

from offerlens.functions.dates import iso_calendar, parse_instant
from offerlens.functions.location import city_columns, postal_department
from offerlens.functions.salary import salary_columns
from offerlens.functions.text import mentions_any, normalize_contract, skills_found, skills_found_bounded, title_case
from offerlens.schemas import PLACE
from tests.builders import PLACES

SALARY_CASES = [
    ("Annuel de 40000 Euros à 50000 Euros", (40000, 50000, 45000), (40000, 50000, 45000)),
    ("Annuel de 45000.0 Euros à 65000.0 Euros sur 12.0 mois", (None, None, None), (45000, 65000, 55000)),
    ("Annuel de 24000 Euros sur 12 mois", (288000, 288000, 288000), (24000, 24000, 24000)),
    ("Mensuel de 2500.0 Euros à 3000.0 Euros sur 12.0 mois", (30000, 36000, 33000), (30000, 36000, 33000)),
    ("Mensuel de 810 Euros à 1801 Euros", (9720, 21612, 15666), (9720, 21612, 15666)),
    ("Mensuel de 2000,50 Euros sur 13 mois", (24006, 24006, 24006), (24006, 24006, 24006)),
    ("Mensuel de 2500 Euros pour 150 heures", (30000, 1800, 15900), (30000, 1800, 15900)),
    ("De 30000 à 40000 + prime 5000", (30000, 40000, 35000), (30000, 40000, 35000)),
    ("2500 €", (30000, 30000, 30000), (30000, 30000, 30000)),
    ("14999", (179988, 179988, 179988), (179988, 179988, 179988)),
    ("15000", (15000, 15000, 15000), (15000, 15000, 15000)),
    ("300000", (300000, 300000, 300000), (300000, 300000, 300000)),
    ("300001", (None, None, None), (None, None, None)),
    ("Horaire de 12.5 Euros sur 12 mois", (None, None, None), (None, None, None)),
    ("45 000 €", (None, None, None), (None, None, None)),
    ("Mensuel de 3500 Euros à 3800 Euros", (42000, 45600, 43800), (42000, 45600, 43800)),
    ("Selon profil", (None, None, None), (None, None, None)),
    ("", (None, None, None), (None, None, None)),
    ("  \t", (None, None, None), (None, None, None)),
    (None, (None, None, None), (None, None, None)),
]


@pytest.mark.parametrize("strict", [False, True])
def test_salary(spark, strict):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(SALARY_CASES)], "i int, label string")
    lo, hi, mid = salary_columns(F.col("label"), strict=strict)
    got = {r.i: (r.lo, r.hi, r.mid) for r in df.select("i", lo.alias("lo"), hi.alias("hi"), mid.alias("mid")).collect()}
    for i, case in enumerate(SALARY_CASES):
        want = case[2] if strict else case[1]
        assert got[i] == tuple(None if w is None else float(w) for w in want), case[0]


def test_salary_amounts_all_or_nothing(spark):
    labels = ["Mensuel de 1200 Euros", "Annuel de 999999 Euros", "12 mois", "De 5000 à 9 €", "1e5 €"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    lo, hi, mid = salary_columns(F.col("label"))
    for r in df.select(lo.alias("a"), hi.alias("b"), mid.alias("c")).collect():
        assert (r.a is None) == (r.b is None) == (r.c is None)
        if r.c is not None:
            assert 15000 <= r.c <= 300000


LOCATION_CASES = [
    # case, city, department_api, department, department_api strict
    (0, "Paris", "75", "75", "75"),
    (1, "Lyon 1Er Arrondissement", "69", "69", "69"),
    (2, "Nanterre", "92", "92", "92"),
    (3, "Aix-En-Provence", "13", "13", "13"),
    (4, "Villeneuve D'Ascq", "59", "59", "59"),
    (5, "Fort-De-France", "97", "972", "97"),
    (6, "Ajaccio", "20", "2A", "20"),
    (7, "Paris 08", "No", "75", ""),
    (8, "Vélizy - Villacoublay", "78", "78", "78"),
    (9, "", "75", "75", "75"),
    (10, None, "No", "No", ""),
    (11, None, "No", "No", "75"),
    (12, None, "69", "69", "69"),
    (13, None, "", "", ""),
]


def test_location(spark):
    rows = []
    for case, *_ in LOCATION_CASES:
        p = None if case == 13 else PLACES[case] + (None, None)
        rows.append((case, p))
    df = spark.createDataFrame(rows, f"case int, lieu {PLACE.simpleString()}")
    df = df.withColumn("city_raw", F.coalesce(F.col("lieu.libelle"), F.lit("")))
    dept, city, geo = city_columns("city_raw")
    api = postal_department(F.col("lieu"))
    out = df.select(
        "case", dept.alias("dept"), city.alias("city"), geo.alias("geo"), api.alias("api"),
        F.coalesce(dept, api).alias("department"), postal_department(F.col("lieu"), strict=True).alias("strict"),
    ).collect()
    got = {r.case: r for r in out}
    for case, city, api_want, dept_want, strict_want in LOCATION_CASES:
        r = got[case]
        assert r.city == city, case
        assert r.api == api_want, case
        assert r.department == dept_want, case
        assert r.strict == strict_want, case
    assert got[0].geo == "Paris, 75, France"
    assert got[9].geo == ", 75, France"
    assert got[8].dept == "78"
    assert all(got[c].geo is None for c in (10, 11, 12, 13))


def test_postal_code_padding_and_short_codes(spark):
    df = spark.createDataFrame(
        [(1, ("x", " 75700 ", None, None, None)), (2, ("x", "7", "13055", None, None)),
         (3, ("x", "\t", "A1", None, None)), (4, ("x", "", None, None, None))],
        f"k int, lieu {PLACE.simpleString()}",
    )
    got = dict(df.select("k", postal_department(F.col("lieu")).alias("d")).collect())
    assert got == {1: "75", 2: "13", 3: "", 4: ""}


def test_title_case(spark):
    df = spark.createDataFrame([("aix-en-provence",), ("VILLENEUVE D'ASCQ",), ("saint-étienne 2e",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Aix-En-Provence", "Villeneuve D'Ascq", "Saint-Étienne 2E", "", None]


SKILL_CASES = [
    ("PostgreSQL et transformation digitale", ["git", "postgresql", "sql"], False),
    ("Tableaux de bord PowerBI, PySpark", ["spark", "tableau"], False),
    ("Python, python, cloud hybride", ["python"], True),
    ("Pas de TÉLÉTRAVAIL", [], True),
    ("télé-travail possible", [], False),
    (None, [], False),
]


def test_skills_and_remote(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(SKILL_CASES)], "i int, d string")
    low = F.lower(F.col("d"))
    got = {r.i: (r.s, r.r) for r in df.select("i", skills_found(low).alias("s"), mentions_any(low).alias("r")).collect()}
    for i, (_, skills, remote) in enumerate(SKILL_CASES):
        assert got[i] == (skills, remote)


def test_word_bounded_skills(spark):
    cases = [
        ("PostgreSQL et transformation digitale", ["postgresql"]),
        ("PySpark et python3", []),
        ("PL/SQL, Power BI, scikit-learn!", ["power bi", "scikit-learn", "sql"]),
        ("Machine Learning & deep learning; AWS/GCP", ["aws", "deep learning", "gcp", "machine learning"]),
        ("git-flow, dbt_core, k8s", ["dbt", "git"]),
        (None, []),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, d string")
    got = dict(df.select("i", skills_found_bounded(F.lower(F.col("d"))).alias("s")).collect())
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i][0]


def test_dates_in_any_session_zone(spark):
    cases = [
        ("2026-03-18T09:15:00.000Z", 2026, 12, 3),
        ("2026-03-22T23:30:00.000Z", 2026, 12, 3),
        ("2025-12-29T00:00:00.000Z", 2026, 1, 12),
        ("2027-01-01T12:00:00.000Z", 2026, 53, 1),
        ("2025-06-01T00:30:00+01:00", 2025, 22, 5),
        ("01/12/2025", None, None, None),
        ("n/a", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, s string")
    y, w, m = iso_calendar(parse_instant(F.col("s")))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Paris", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r.i: (r.y, r.w, r.m) for r in df.select("i", y.alias("y"), w.alias("w"), m.alias("m")).collect()}
            for i, c in enumerate(cases):
                assert got[i] == c[1:], (zone, c[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_contract(spark):
    df = spark.createDataFrame([("CDI",), (" cdi ",), ("cdi\t",), (" Cdd\n",), ("c d i",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_contract(F.col("c"))).collect()] == ["CDI", "CDI", "CDI", "CDD", "C D I", ""]


def test_role_families(spark):
    from offerlens.operators.insights import role_family

    titles = [
        ("Stage - Data Engineer (H/F)", "internship"), ("Alternance - Data Analyst", "apprenticeship"),
        ("Architecte Data", "architect"), ("Lead Data Engineer", "lead"), ("Chef de projet Data", "lead"),
        ("Data Scientist Senior", "senior"), ("Développeur Python confirmé", "senior"),
        ("Analyste SQL Junior", "junior"), ("Data Engineer", "other"), (None, "other"),
        ("STAGE Architecte", "internship"), ("Auditeur interne", "other"), ("Développeur Internet", "other"),
        ("Responsable commercial international", "lead"), ("Apprentie comptable", "apprenticeship"),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(titles)], "i int, title string")
    got = dict(df.select("i", role_family(F.col("title"))).collect())
    assert [got[i] for i in range(len(titles))] == [f for _, f in titles]


def test_date_with_a_line_break_is_not_a_date(spark):
    from offerlens.functions.dates import parse_instant

    df = spark.createDataFrame([("2026-03-16T08:00:00Z\n",), ("2026-03-16T08:00:00Z",)], "t string")
    assert [r[0] is None for r in df.select(parse_instant(F.col("t"))).collect()] == [True, False]


def test_page_body_must_be_one_json_value(spark):
    from offerlens.operators.pages import page_offers

    good = '{"resultats":[{"id":"A"}]}'
    df = spark.createDataFrame([(good,), (good + " trailing",), (good + "," + good,), ("",)], "body string")
    assert page_offers(df).count() == 1
