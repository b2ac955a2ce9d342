"""Reports on the collection process: arrivals, lags, runs, search terms and reposts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.dates import iso_calendar, parse_instant, utc_date
from offerlens.functions.text import ustrip
from offerlens.operators.dedup import dedup_offers
from offerlens.operators.medians import exact_medians
from offerlens.operators.pages import page_offers
from offerlens.operators.stats import count_true, pct, rows

MICROS_PER_HOUR = 3_600_000_000.0


def daily_arrivals(raw: DataFrame) -> DataFrame:
    """Per UTC collection day: rows received, offers seen for the first time, repeat rows.

    The first arrival of each id is found with a grouped minimum (combined map-side, so a
    frequently repeated id costs one partial row per task) and matched back by arrival
    number, which is unique and spreads evenly.
    """
    arrivals = raw.select("ingest_seq", "id", utc_date(F.col("collected_at")).alias("day")).distinct()
    firsts = arrivals.groupBy("id").agg(F.min("ingest_seq").alias("ingest_seq")).select(
        "ingest_seq", F.lit(True).alias("_first")
    )
    flagged = arrivals.join(firsts, "ingest_seq", "left")
    return (
        flagged.groupBy("day")
        .agg(rows().alias("received_rows"), count_true(F.col("_first").isNotNull()).alias("new_offers"))
        .withColumn("repeat_rows", F.col("received_rows") - F.col("new_offers"))
    )


def arrival_lag_by_week(raw: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """Hours from creation to collection per ISO creation week: count, exact median, late offers.

    Most lags are different, and one week may hold a large share of all offers, so the medians come
    from a distributed selection.
    """
    offers = dedup_offers(raw).select(
        parse_instant(F.col("dateCreation")).alias("_created"), "collected_at"
    ).filter(F.col("_created").isNotNull())
    year, week, _ = iso_calendar(F.col("_created"))
    lag = (F.unix_micros("collected_at") - F.unix_micros("_created")) / F.lit(MICROS_PER_HOUR)
    lags = offers.select(year.alias("year"), week.alias("week"), lag.alias("lag"))
    counts = lags.groupBy("year", "week").agg(
        rows().alias("nb_offres"), count_true(F.col("lag") > F.lit(late_hours)).alias("late_offres")
    )
    medians = exact_medians(lags, ["year", "week"], "lag", "median_lag_hours")
    return counts.join(medians, ["year", "week"], "left").select(
        "year", "week", "nb_offres", "median_lag_hours", "late_offres"
    )


def run_collection_report(runs: DataFrame, raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: status, raw rows received, offers in its usable landed pages, duration."""
    raw_counts = (
        raw.select("run_id", "ingest_seq").distinct().groupBy("run_id").agg(rows().alias("raw_rows"))
    )
    page_counts = (
        page_offers(pages).groupBy("run_id").agg(F.sum(F.size("resultats")).cast("long").alias("page_offers"))
    )
    duration = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return (
        runs.join(raw_counts, "run_id", "left")
        .join(page_counts, "run_id", "left")
        .select(
            "run_id", "search_terms", "status",
            F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
            F.coalesce("page_offers", F.lit(0)).cast("long").alias("page_offers"),
            duration.alias("duration_s"),
        )
    )


def resume_incomplete_runs(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """For stopped or failed runs, pages landed well and the first page start still missing.

    Candidate starts are ``k * page_size`` for ``k < max_pages`` (a small, per-run bound), and
    an anti join against the well-landed starts leaves the missing ones.
    """
    open_runs = runs.filter(F.col("status") != "completed").join(
        pages.select("run_id").distinct(), "run_id", "left_semi"
    )
    landed = (
        page_offers(pages)
        .filter(F.col("http_status").isin(200, 206))
        .select("run_id", "page_start")
        .distinct()
    )
    landed_counts = landed.groupBy("run_id").agg(rows().alias("pages_landed"))
    candidates = (
        open_runs.filter(F.col("max_pages") > 0)
        .select("run_id", "page_size", F.explode(F.sequence(F.lit(0), F.col("max_pages") - F.lit(1))).alias("_k"))
        .select("run_id", (F.col("_k") * F.col("page_size")).cast("long").alias("page_start"))
    )
    missing = candidates.join(landed, ["run_id", "page_start"], "left_anti").groupBy("run_id").agg(
        F.min("page_start").alias("resume_from")
    )
    return (
        open_runs.join(landed_counts, "run_id", "left")
        .join(missing, "run_id", "left")
        .select(
            "run_id", "search_terms", "status",
            F.coalesce("pages_landed", F.lit(0)).cast("long").alias("pages_landed"),
            "resume_from",
        )
    )


def search_term_overlap(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per search keyword set: distinct offers found, and those no other keyword set found."""
    pairs = (
        raw.filter(F.col("id").isNotNull())
        .select("id", "run_id")
        .join(runs.select("run_id", "search_terms"), "run_id")
        .select("search_terms", "id")
        .distinct()
    )
    per_id = pairs.groupBy("id").agg(rows().alias("_terms"))
    return (
        pairs.join(per_id, "id")
        .groupBy("search_terms")
        .agg(rows().alias("nb_offres"), count_true(F.col("_terms") == 1).alias("exclusive_offres"))
    )


def repost_rate_by_company(raw: DataFrame) -> DataFrame:
    """Per employer: rows received, distinct offers, and the share of rows that are repeats.

    Counting per (employer, id) first spreads a large employer over many shuffle partitions
    before the per-employer sum.
    """
    arrivals = (
        raw.filter(F.col("id").isNotNull() & (ustrip(F.col("entreprise.nom")) != ""))
        .select("ingest_seq", "id", F.col("entreprise.nom").alias("company_name"))
        .distinct()
    )
    per_offer = arrivals.groupBy("company_name", "id").agg(rows().alias("_n"))
    return (
        per_offer.groupBy("company_name")
        .agg(F.sum("_n").cast("long").alias("received_rows"), rows().alias("distinct_offers"))
        .withColumn("repost_rows", F.col("received_rows") - F.col("distinct_offers"))
        .withColumn("pct_repost", pct(F.col("repost_rows"), F.col("received_rows")))
    )


def offer_lifetime(raw: DataFrame) -> DataFrame:
    """Per offer: creation instant (first arrival), last update and last receipt over all
    copies, and the days from creation to each.

    One grouped aggregation by id with map-side combining, so a frequently re-sent offer
    costs one partial row per task. Unreadable dates are null, and so are the day counts
    that depend on them. Null ids are left out.
    """
    rows_ = raw.filter(F.col("id").isNotNull()).select(
        "id", "ingest_seq", "collected_at",
        parse_instant(F.col("dateCreation")).alias("_created"),
        parse_instant(F.col("dateActualisation")).alias("_updated"),
    )
    agg = rows_.groupBy("id").agg(
        F.min_by("_created", "ingest_seq").alias("date_creation"),
        F.max("_updated").alias("last_update"),
        F.max("collected_at").alias("last_seen"),
    )
    day = F.lit(86_400_000_000.0)
    return agg.select(
        "id", "date_creation", "last_update", "last_seen",
        ((F.unix_micros("last_update") - F.unix_micros("date_creation")) / day).alias("days_to_last_update"),
        ((F.unix_micros("last_seen") - F.unix_micros("date_creation")) / day).alias("days_to_last_seen"),
    )


def monday(day: Column) -> Column:
    """The first day of a date's ISO week."""
    return F.date_sub(day, F.weekday(day))


def open_offers_by_week(raw: DataFrame) -> DataFrame:
    """Offers open in each ISO week, those created in it and those last seen in it.

    An offer is open from the week of its creation to that of its last receipt. Only the starts and ends
    are counted; running sums of the two give the offers that are open, also in weeks without either.
    """
    life = offer_lifetime(raw).filter(F.col("date_creation").isNotNull())
    first = monday(utc_date(F.col("date_creation")))
    spans = life.select(first.alias("first"), F.greatest(first, monday(utc_date(F.col("last_seen")))).alias("last"))
    events = spans.select(F.explode(F.array(
        F.struct(F.col("first").alias("week_start"), F.lit(1).alias("new"), F.lit(0).alias("gone")),
        F.struct(F.col("last").alias("week_start"), F.lit(0).alias("new"), F.lit(1).alias("gone")),
    )).alias("event")).select("event.*")
    weeks = events.groupBy("week_start").agg(F.sum("new").alias("new"), F.sum("gone").alias("gone"))

    # One row per week with an event: the calendar bounds what this window holds, not the offers.
    by_week = Window.orderBy("week_start")
    left = F.sum(F.col("new") - F.col("gone")).over(by_week)
    running = weeks.select("*", left.alias("left"), F.lead("week_start").over(by_week).alias("next"))
    quiet = F.when(
        (F.col("left") > 0) & (F.col("next") > F.date_add("week_start", 7)),
        F.sequence(F.date_add("week_start", 7), F.date_sub("next", 7), F.expr("interval 7 days")),
    )
    listed = running.select(
        F.explode(F.concat(
            F.array(F.struct("week_start", (F.col("left") + F.col("gone")).alias("open"), "new", "gone")),
            F.transform(
                F.coalesce(quiet, F.array().cast("array<date>")),
                lambda day: F.struct(
                    day.alias("week_start"), F.col("left").alias("open"),
                    F.lit(0).cast("long").alias("new"), F.lit(0).cast("long").alias("gone"),
                ),
            ),
        )).alias("row")
    ).select("row.*")
    return listed.select(
        F.extract(F.lit("YEAROFWEEK"), F.col("week_start")).cast("long").alias("year"),
        F.weekofyear("week_start").cast("long").alias("week"),
        F.col("open").alias("open_offres"), F.col("new").alias("new_offres"), F.col("gone").alias("last_seen_offres"),
    )
