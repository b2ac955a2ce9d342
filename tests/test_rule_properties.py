"""Laws of the salary and place rules on generated labels, and cases worked out by hand."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlens.functions.location import city_columns
from offerlens.functions.salary import salary_columns

SALARY_WORDS = st.sampled_from(
    ["Annuel de", "Mensuel de", "Horaire de", "Euros", "sur 12 mois", "à", "Selon profil", "1800.5", "2 100", "38000", "45000,00", "12"]
)
PLACE_WORDS = st.sampled_from(["PARIS", "saint-étienne", "d'ascq", "75", "LYON", "Vélizy"])
MANY = {"min_size": 100, "max_size": 100}


def salaries(spark, labels):
    low, high, middle = salary_columns(F.col("label"))
    df = spark.createDataFrame(list(enumerate(labels)), "i int, label string")
    rows = df.select("i", low.alias("low"), high.alias("high"), middle.alias("middle")).orderBy("i").collect()
    return [(r.low, r.high, r.middle) for r in rows]


def test_salaries_worked_out_by_hand(spark):
    cases = {
        "Annuel de 40000 Euros à 50000 Euros": (40000.0, 50000.0, 45000.0),
        "Mensuel de 2000 Euros": (24000.0, 24000.0, 24000.0),
        "Mensuel de 2000,50 Euros à 3000 Euros": (24006.0, 36000.0, 30003.0),
        "Annuel de 900000 Euros": (None, None, None),
        "Selon profil": (None, None, None),
        "": (None, None, None),
    }
    assert salaries(spark, list(cases)) == list(cases.values())


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(SALARY_WORDS, max_size=6).map(" ".join), **MANY))
def test_salary_laws(spark, labels):
    found = salaries(spark, labels)
    assert salaries(spark, [label.replace(" ", " ") for label in labels]) == found
    assert salaries(spark, [label + "€" for label in labels]) == found
    for low, high, middle in found:
        assert (low is None) == (high is None) == (middle is None)
        assert middle is None or (15000 <= middle <= 300000 and middle == (low + high) / 2)


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(PLACE_WORDS, min_size=1, max_size=3).map(" ".join), **MANY))
def test_place_laws(spark, places):
    def cities(labels):
        department, city, _ = city_columns("city_raw")
        df = spark.createDataFrame(list(enumerate(labels)), "i int, city_raw string")
        rows = df.select("i", department.alias("department"), city.alias("city")).orderBy("i").collect()
        return [(r.department, r.city) for r in rows]

    found = cities([f"69 - {place}" for place in places])
    assert all(department == "69" for department, _ in found)
    assert [city.lower() for _, city in found] == [place.lower() for place in places]
    assert cities([f"69 - {place} CEDEX 9" for place in places]) == found
    assert cities([f"69 - {place.upper()}" for place in places]) == found
    assert cities(places) == [(None, None)] * len(places)
