"""Four-week moving average across ISO year boundaries, against Python's ISO calendar."""

import datetime as dt
import random

from offerlens.operators.insights import weekly_trend_rolling

FACTS = "year bigint, week bigint"


def brute_rolling(counts):
    out = {}
    for (y, w), n in counts.items():
        monday = dt.date.fromisocalendar(y, w, 1)
        window = 0
        for back in range(4):
            iso = (monday - dt.timedelta(weeks=back)).isocalendar()
            window += counts.get((iso[0], iso[1]), 0)
        out[(y, w)] = (n, window / 4)
    return out


def test_rolling_across_53_week_year(spark):
    rnd = random.Random(3)
    weeks = [(2025, w) for w in range(45, 53)] + [(2026, w) for w in range(1, 54)] + [(2027, w) for w in range(1, 6)]
    kept = [wk for wk in weeks if rnd.random() < 0.7] + [(2026, 53), (2027, 1)]
    rows = []
    for wk in set(kept):
        rows += [wk] * rnd.randint(1, 4)
    rows += [(None, None)] * 3  # undated offers are left out
    counts = {}
    for wk in rows:
        if wk[0] is not None:
            counts[wk] = counts.get(wk, 0) + 1
    got = {(r.year, r.week): (r.nb_offres, r.rolling_4w)
           for r in weekly_trend_rolling(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == brute_rolling(counts)
