"""File streams of raw offers and pages: exactly-once first arrivals across restarts."""

import os
import shutil
import time

from pyspark.sql import functions as F

from offerlens.operators.dedup import dedup_offers
from offerlens.operators import model
from offerlens.operators.clean import clean_offers
from offerlens.operators.pages import pages_to_raw
from offerlens.schemas import RAW
from offerlens.sources.tables import offer_pages, offers_raw
from offerlens.streaming.arrivals import (
    PAGE_OFFER_SCHEMA, FirstArrivalWriter, read_sink, start_offer_stream, start_page_stream,
)
from offerlens.streaming.counts import run_count_stream, skill_totals, week_totals


def land_in_chunks(spark, df, order_col, folder, chunks, staging):
    """Write ``df`` as ``chunks`` single Parquet files, in ``order_col`` order, into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.approxQuantile(order_col, [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(chunks):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        tmp = os.path.join(staging, f"chunk{i}")
        part.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, src), os.path.join(folder, f"chunk{i:03d}.parquet")))
    return paths


def land(pairs, start_index=0):
    """Copy files into the landing folder with increasing modification times (arrival order)."""
    base = time.time() - 1000
    for i, (src, dst) in enumerate(pairs, start=start_index):
        shutil.copy(src, dst)
        os.utime(dst, (base + i, base + i))


def rows_by_id(df):
    return sorted((r.id or "", r.ingest_seq) for r in df.select("id", "ingest_seq").collect())


def test_offer_stream_survives_restart(spark, small_tables, scratch):
    raw = offers_raw(spark, small_tables)
    landing = os.path.join(scratch, "landing")
    files = land_in_chunks(spark, raw, "ingest_seq", landing, 4, os.path.join(scratch, "staging"))
    land(files[:2])
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    start_offer_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    partial = read_sink(spark, sink, RAW).count()
    land(files[2:], start_index=2)
    start_offer_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    start_offer_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    result = read_sink(spark, sink, RAW)
    assert 0 < partial < result.count()
    assert rows_by_id(result) == rows_by_id(dedup_offers(raw))


def test_offers_may_land_in_any_order(spark, small_tables, scratch):
    raw = offers_raw(spark, small_tables)
    landing = os.path.join(scratch, "landing")
    files = land_in_chunks(spark, raw, "ingest_seq", landing, 4, os.path.join(scratch, "staging"))
    folder = os.path.join(scratch, "run")
    for i, place in enumerate((3, 1, 2, 0)):  # each landing is read by a new run, as after a restart
        land([files[place]], start_index=i)
        paths = run_count_stream(spark, landing, folder, max_files_per_trigger=1)
    assert rows_by_id(read_sink(spark, paths["offers"], RAW, order=["ingest_seq"])) == rows_by_id(dedup_offers(raw))
    clean = clean_offers(raw)
    skills = dict(model.fact_offer_skills(clean).groupBy("skill").count().collect())
    assert dict(skill_totals(spark, paths["skills"]).collect()) == skills
    weeks = {(r.year, r.week): r["count"] for r in clean.groupBy("year", "week").count().collect()}
    assert {(r.year, r.week): r.nb_offres for r in week_totals(spark, paths["weeks"]).collect()} == weeks


def test_retried_batch_writes_once(spark, small_tables, scratch):
    raw = offers_raw(spark, small_tables)
    sink = os.path.join(scratch, "sink")
    writer = FirstArrivalWriter(sink, RAW, ["ingest_seq"])
    first, second = raw.filter("ingest_seq % 2 = 0"), raw.filter("ingest_seq % 2 = 1")
    writer(first, 0)
    writer(second, 1)
    writer(second, 1)  # the same batch again, as after a restart
    assert rows_by_id(read_sink(spark, sink, RAW, order=["ingest_seq"])) == rows_by_id(dedup_offers(raw))


def test_page_stream_matches_batch(spark, small_tables, scratch):
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    start_page_stream(spark, small_tables, sink, ckpt, "offer_pages.parquet").awaitTermination()
    got = sorted((r.id or "", r.source_file, r.position) for r in read_sink(spark, sink, PAGE_OFFER_SCHEMA).collect())
    want = sorted((r.id or "", r.source_file, r.position) for r in pages_to_raw(offer_pages(spark, small_tables)).collect())
    assert got == want


def test_running_counts_match_batch(spark, small_tables, scratch):
    raw = offers_raw(spark, small_tables)
    landing = os.path.join(scratch, "landing")
    land(land_in_chunks(spark, raw, "ingest_seq", landing, 3, os.path.join(scratch, "staging")))
    paths = run_count_stream(spark, landing, os.path.join(scratch, "run"), max_files_per_trigger=1)
    clean = clean_offers(raw)
    skills = dict(model.fact_offer_skills(clean).groupBy("skill").count().collect())
    assert dict(skill_totals(spark, paths["skills"]).collect()) == skills
    weeks = {(r.year, r.week): r["count"] for r in clean.groupBy("year", "week").count().collect()}
    assert {(r.year, r.week): r.nb_offres for r in week_totals(spark, paths["weeks"]).collect()} == weeks


def test_streams_read_tables_stored_as_folders(spark, small_tables, scratch):
    from offerlens import jobs

    for name in ("offers_raw", "offer_pages"):
        table = spark.read.parquet(f"{small_tables}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_dedup_offers, jobs.stream_ingest_pages, jobs.stream_skill_counts, jobs.stream_weekly_counts):
        assert job(spark, scratch).count() == job(spark, small_tables).count() > 0
