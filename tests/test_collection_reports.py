"""Collection reports on rows built by the test."""

import datetime as dt

from offerlens.operators.collection import daily_arrivals, offer_lifetime
from tests.builders import offer, raw_frame


def test_offer_lifetime_uses_first_arrival_date(spark):
    day = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = [
        offer(1, "A", date=None, updated="2026-03-02T00:00:00Z", collected=day),
        offer(2, "A", date="2026-03-01T00:00:00Z", updated="2026-03-05T12:00:00Z", collected=day + dt.timedelta(days=9)),
        offer(3, "B", date="2026-03-01T00:00:00Z", updated="n/a", collected=day + dt.timedelta(days=2)),
        offer(4, None, date="2026-03-01T00:00:00Z"),
    ]
    got = {r.id: r for r in offer_lifetime(raw_frame(spark, rows)).collect()}
    assert set(got) == {"A", "B"}
    # The first copy of A has no readable creation date, so its day counts are unknown.
    assert got["A"].date_creation is None and got["A"].days_to_last_update is None
    assert got["A"].last_update == dt.datetime(2026, 3, 5, 12, 0, 0)
    assert got["B"].days_to_last_seen == 2.0 and got["B"].last_update is None


def test_daily_arrivals_counts_first_arrivals(spark):
    day = dt.datetime(2026, 3, 1, 8, 0, 0)
    rows = [
        offer(1, "A", collected=day), offer(1, "A", collected=day),           # a full copy
        offer(2, "B", collected=day), offer(3, "A", collected=day + dt.timedelta(days=1)),
        offer(4, None, collected=day + dt.timedelta(days=1)), offer(5, None, collected=day + dt.timedelta(days=1)),
    ]
    got = {r.day: (r.received_rows, r.new_offers, r.repeat_rows) for r in daily_arrivals(raw_frame(spark, rows)).collect()}
    assert got == {dt.date(2026, 3, 1): (2, 2, 0), dt.date(2026, 3, 2): (3, 1, 2)}


def test_search_laws(spark):
    from offerlens.operators.search import search_offers

    clean = spark.createDataFrame(
        [("a", "Développeur PYTHON", "Data et SQL"), ("b", None, "python"), ("c", "Chef", None), ("d", "x", "postgresql")],
        "id string, title string, description string",
    )
    got = {r.id: r.matched_terms for r in search_offers(clean, "Python SQL").collect()}
    assert got == {"a": ["python", "sql"], "b": ["python"], "d": ["sql"]}
    assert {r.id: r.matched_terms for r in search_offers(clean, "pYtHoN\tsql").collect()} == got
    assert search_offers(clean, "   ").count() == 0
