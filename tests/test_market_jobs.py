"""Reach of communes, employer names, stock of offers, medians and terms on small made-up rows."""

import datetime as dt
import math
import random
import statistics
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from offerlens.operators.clean import clean_offers
from offerlens.operators.collection import open_offers_by_week
from offerlens.operators.employers import employer_registry
from offerlens.operators.medians import exact_medians
from offerlens.operators.reach import jobs_within_reach
from offerlens.operators.terms import description_terms
from tests.builders import offer, raw_frame

COMMUNES = "commune_code string, name string, postal_code string, department_code string, latitude double, longitude double"


def test_medians_of_large_and_small_groups(spark):
    rng = random.Random(1)
    rows = [("hot", rng.gauss(0, 1), 1) for _ in range(501)] + [("tied", 5.0, 1)] * 200 + [("even", float(v), 1) for v in (4, 1, 3, 2)]
    rows += [(None, 7.0, 3), (None, 9.0, 2), ("none", None, 1), ("one", -1.5, 1), ("pair", 1.0, 4), ("pair", 2.0, 4)]
    df = spark.createDataFrame(rows, "key string, value double, times int")
    groups = defaultdict(list)
    for key, value, times in rows:
        groups[key] += [value] * times if value is not None else []
    got = {r.key: r.middle for r in exact_medians(df, ["key"], "value", "middle", F.col("times")).collect()}
    assert got == {key: statistics.median(values) for key, values in groups.items() if values}


def test_a_large_group_is_spread_over_ranges(spark):
    df = spark.range(50_000).select(F.lit("all").alias("key"), F.rand(3).alias("value"))
    ranged = df.groupBy("key", "value").count().repartitionByRange(8, "key", "value")
    sizes = [r["count"] for r in ranged.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 25_000
    assert exact_medians(df, ["key"], "value", "middle").first().middle == statistics.median(r.value for r in df.collect())


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))


def test_reach_equals_all_distances(spark):
    rng = random.Random(2)
    centres = [(48.85, 2.35), (-17.8, 179.98), (-17.8, -179.98), (0.0, 0.0), (89.9, 40.0), (-21.1, 55.5)]
    near = [(max(-90.0, min(90.0, a + rng.uniform(-0.4, 0.4))), b + rng.uniform(-0.4, 0.4)) for a, b in centres for _ in range(25)]
    near = [(a, b - 360 if b > 180 else b + 360 if b < -180 else b) for a, b in near]
    communes = [(str(i), f"Place {i}", "", "", a, b) for i, (a, b) in enumerate([*centres, (45.0, 45.0), *near[::10]])]
    pay = {i: rng.choice((None, 30000, 41000, 52000)) for i in range(len(near))}
    rows = [
        offer(i, f"o{i}", place_case=0, lat=a, lon=b, salary=pay[i] and f"Annuel de {pay[i]} Euros") for i, (a, b) in enumerate(near)
    ]
    rows += [offer(900, "far", place_case=0, lat=200.0, lon=0.0), offer(901, "nowhere"), offer(902, "o1", place_case=0, lat=0.0, lon=0.0)]
    got = jobs_within_reach(raw_frame(spark, rows), spark.createDataFrame(communes, COMMUNES)).collect()
    assert len(got) == len(communes)
    for row in got:
        a, b = communes[int(row.commune_code)][4:]
        found = [i for i, place in enumerate(near) if km(a, b, *place) <= 30]
        paid = [pay[i] for i in found if pay[i]]
        assert row.nb_offres == len(found)
        assert row.median_salary == (math.floor(statistics.median(paid) + 0.5) if paid else None)


def test_spellings_of_an_employer(spark):
    names = ["Éclair SA", "ECLAIR sa", "eclair-s.a.", "ECLAIR sa", "Eclair", "ﬁn", "FIN", "★", "☆", "★", "Société ２", "societe 2", " ", ""]
    rows = [offer(i, f"o{i}", company=name) for i, name in enumerate(names)]
    got = {r.company_name: r for r in employer_registry(clean_offers(raw_frame(spark, rows))).collect()}
    groups = defaultdict(list)
    for name in filter(str.strip, names):
        key = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
        groups[key.lower() or (name,)].append(name)
    assert set(got) == set(filter(str.strip, names))
    for spellings in groups.values():
        common = min(set(spellings), key=lambda name: (-spellings.count(name), name))
        for name in spellings:
            assert got[name][1:] == (common, spellings.count(name), len(spellings))


def test_open_offers_include_quiet_weeks(spark):
    def seen(day):
        return dt.datetime(2026, 1, day, 9)

    rows = [
        offer(1, "a", date="2025-12-29T08:00:00.000Z", collected=seen(2)), offer(2, "a", date="2020-01-01T08:00:00.000Z", collected=seen(27)),
        offer(3, "b", date="2026-01-26T08:00:00.000Z", collected=seen(5)), offer(4, None, date="2026-01-01T08:00:00.000Z"),
        offer(5, "c", date="n/a", collected=seen(5)), offer(6, "d", date="2026-02-23T08:00:00.000Z", collected=seen(5)),
    ]
    got = sorted(map(tuple, open_offers_by_week(raw_frame(spark, rows)).collect()))
    assert got == [(2026, 1, 1, 1, 0), (2026, 2, 1, 0, 0), (2026, 3, 1, 0, 0), (2026, 4, 1, 0, 0), (2026, 5, 2, 1, 2), (2026, 9, 1, 1, 1)]


def test_weekly_stock_adds_up(spark, small_tables):
    rows = open_offers_by_week(spark.read.parquet(f"{small_tables}/offers_raw.parquet")).collect()
    weeks = {dt.date.fromisocalendar(r.year, r.week, 1): r for r in rows}
    for day, row in weeks.items():
        before = weeks.get(day - dt.timedelta(7))
        assert row.open_offres == (before.open_offres - before.last_seen_offres if before else 0) + row.new_offres
    assert sum(r.new_offres for r in rows) == sum(r.last_seen_offres for r in rows)


def test_terms_of_descriptions(spark):
    texts = {"a": "Power-BI, SQL", "b": "sql sql SQL", "c": None, "d": " - ", "e": "Été２ à", "f": "seul"}
    rows = [offer(i, key, text, company="" if key == "b" else "Acme") for i, (key, text) in enumerate(texts.items())]
    got = {r.term: (r.nb_offres, r.nb_companies) for r in description_terms(clean_offers(raw_frame(spark, rows))).collect()}
    once = ("power", "bi", "power bi", "bi sql", "été２", "à", "été２ à", "seul")
    assert got == {"sql": (2, 1), "sql sql": (1, 0)} | dict.fromkeys(once, (1, 1))


def test_a_word_in_every_offer_and_a_large_employer(spark):
    rows = [offer(i, str(i), f"partout mot{i}", company="Grand" if i % 3 else f"Petit {i}") for i in range(90)]
    got = {r.term: (r.nb_offres, r.nb_companies) for r in description_terms(clean_offers(raw_frame(spark, rows))).collect()}
    assert got["partout"] == (90, 31) and got["mot7"] == (1, 1) and len(got) == 181


def test_texts_come_together_by_employer_before_they_are_cut_into_terms(spark):
    rows = [offer(i, str(i), f"partout mot{i % 7}", company=("Grand", "", f"Petit {i}")[i % 3]) for i in range(90)]
    terms = description_terms(clean_offers(raw_frame(spark, rows)), task_offers=8)  # "Grand" and offers without employer are spread
    plan = terms._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RepartitionByExpression [employer") and plan.count("regexp_extract_all") == 1
    got = {r.term: (r.nb_offres, r.nb_companies) for r in terms.collect()}
    assert got["partout"] == (90, 31) and len(got) == 15
    for k in range(7):
        users = {i for i in range(90) if i % 7 == k}
        assert got[f"mot{k}"] == got[f"partout mot{k}"] == (len(users), 1 + sum(i % 3 == 2 for i in users))
