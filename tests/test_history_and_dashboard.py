"""The stored history of offers and the stored dashboard, built more than once. All rows are made up."""

import datetime as dt
import json

from offerlens.operators.clean import clean_offers
from offerlens.plans.dashboard import dashboard_reports, publish_market_cube, refresh_dashboard
from offerlens.plans.history import OfferHistory
from offerlens.schemas import OFFER_PAGES
from tests.builders import offer, raw_frame


def day(number):
    return dt.datetime(2026, 3, number, 8)


def page(name, number, *offers):
    body = json.dumps({"resultats": [{"id": i, "intitule": title, "typeContrat": "CDI"} for i, title in offers]})
    values = {"source_file": name, "run_id": 1, "search_terms": "x", "page_start": 0, "fetched_at": day(number), "http_status": 200, "body": body}
    return tuple(values[field] for field in OFFER_PAGES.fieldNames())


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), OFFER_PAGES)


def listed(spark, table):
    rows = table.read(spark).collect()
    return sorted((r.id, r.version, r.title, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows)


def test_history_of_changes(spark, scratch):
    rows = [
        offer(2, "a", title="One", contract="cdi ", collected=day(2)), offer(1, "a", title="One", contract="CDI", collected=day(1)),
        offer(1, "a", title="One", contract="CDI", collected=day(1)), offer(3, "a", title="Two", contract="CDI", collected=day(3)),
        offer(4, None, title="No id", collected=day(3)), offer(5, "b", title=None, contract="CDI", collected=day(3)),
        offer(6, "b", title=None, contract="CDI", collected=day(4)),
    ]
    table = OfferHistory(f"{scratch}/history")
    table.start(raw_frame(spark, rows))
    started = [("a", 1, "One", 1, 3), ("a", 2, "Two", 3, None), ("b", 1, None, 3, None)]
    assert listed(spark, table) == started

    landed = [page("p2", 6, ("a", "One"), ("c", "New"), (None, "x")), page("p1", 5, ("a", "Two"), ("b", "B"))]
    table.update(pages(spark, *landed))
    updated = [
        ("a", 1, "One", 1, 3), ("a", 2, "Two", 3, 6), ("a", 3, "One", 6, None), ("b", 1, None, 3, 5), ("b", 2, "B", 5, None), ("c", 1, "New", 6, None),
    ]
    assert listed(spark, table) == updated
    table.start(raw_frame(spark, rows))
    table.update(pages(spark, *landed))
    assert listed(spark, table) == updated

    # Versions that a stopped run left behind don't count, and the next run replaces them.
    table._versions(spark).where("run = 2").drop("run").write.partitionBy("state").parquet(f"{scratch}/history/versions/run=3")
    assert listed(spark, table) == updated
    table.update(pages(spark, *landed, page("p3", 9, ("c", "Newer"))))
    assert listed(spark, table) == updated[:-1] + [("c", 1, "New", 6, 9), ("c", 2, "Newer", 9, None)]


def test_history_of_nothing(spark, scratch):
    table = OfferHistory(f"{scratch}/history")
    assert table.read(spark).count() == 0
    table.update(pages(spark, page("p", 1)))
    assert table.read(spark).count() == 0


def test_dashboard_is_replaced(spark, scratch):
    first = clean_offers(raw_frame(spark, [offer(i, str(i), "python", "2026-03-16T08:00:00.000Z", "CDI", 0) for i in range(5)]))
    second = clean_offers(raw_frame(spark, [offer(1, "a", "sql", "2026-03-16T08:00:00.000Z", "CDD", 1, "Annuel de 40000 Euros")]))
    refresh_dashboard(spark, first, scratch)
    for _ in range(2):
        counts = {r.report: (r.row_count, r.offers) for r in refresh_dashboard(spark, second, scratch).collect()}
        assert counts["kpi_weekly_trend"] == counts["salary_by_role"] == (1, 1) and counts["kpi_cards"] == (1, None)
        for name, report in dashboard_reports(second).items():
            stored = spark.read.parquet(f"{scratch}/{name}").collect()
            assert stored == report.collect() and len(stored) == counts[name][0]


def test_market_cube_is_replaced_and_counts_each_offer_once(spark, scratch):
    offers = [
        offer(1, "a", "python and sql", contract="CDI", salary="Annuel de 40000 Euros"),
        offer(2, "b", "python", contract="CDD", salary="Annuel de 50000 Euros"),
        offer(3, "c", None, contract=" "),
    ]
    publish_market_cube(spark, clean_offers(raw_frame(spark, offers[1:])), scratch)
    cube = publish_market_cube(spark, clean_offers(raw_frame(spark, offers)), scratch)
    found = {(r.skill, r.contract_type): (r.total_offers, r.median_salary) for r in cube.where("department is null").collect()}
    skills = {skill for skill, _ in found if skill}
    assert len(skills) == 2
    python, sql = sorted(skills, key=lambda skill: skill.lower())
    assert found == {
        (None, None): (3, 45000), (None, "CDI"): (1, 40000), (None, "CDD"): (1, 50000), (python, None): (2, 45000),
        (python, "CDI"): (1, 40000), (python, "CDD"): (1, 50000), (sql, None): (1, 40000), (sql, "CDI"): (1, 40000),
    }
    assert publish_market_cube(spark, clean_offers(raw_frame(spark, [])), scratch).count() == 0
