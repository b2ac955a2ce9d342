"""Landed pages, the incremental merge and the stage jobs, on pages built by the test.

All page content is invented for the test, including the cut-off and error bodies.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from offerlens.operators import collection
from offerlens.operators.pages import flatten_pages, ingest_pages, pages_to_raw
from offerlens.plans import stages
from offerlens.schemas import COLLECTION_RUNS, OFFER_PAGES, RAW
from offerlens.sources import files
from tests.builders import end_to_end_rows, raw_frame

T0 = dt.datetime(2026, 6, 1, 8, 0, 0)


def body(*offers):
    return json.dumps({"resultats": list(offers)}, ensure_ascii=False)


def page_rows():
    a = {"id": "P1", "intitule": "Data Engineer", "description": "Spark et SQL", "extra": 1,
         "lieuTravail": {"libelle": "75 - PARIS", "codePostal": "75001"}}
    b = {"id": "P2", "intitule": "Analyste", "nombrePostes": 2}
    c = {"id": "P1", "intitule": "Data Engineer v2"}
    d = {"intitule": "no id"}
    return [
        ("land/run=1/start=0.json", 1, "Python SQL", 0, T0, 206, body(a, b)),
        ("land/run=1/start=150.json", 1, "Python SQL", 150, T0 + dt.timedelta(seconds=1), 200, body(c, d)),
        ("land/run=1/start=300.json", 1, "Python SQL", 300, T0 + dt.timedelta(seconds=2), 204, "{}"),
        ("land/run=2/start=0.json", 2, "dbt", 0, T0 + dt.timedelta(seconds=3), 500, '{"message": "boom"}'),
        ("land/run=2/start=150.json", 2, "dbt", 150, T0 + dt.timedelta(seconds=4), 200, '{"resultats": [{"id": "'),
        ("land/run=1/start=0.retry1.json", 1, "Python SQL", 0, T0 + dt.timedelta(seconds=5), 200, body(a, b)),
        ("land/run=2/start=300.json", 2, "dbt", 300, T0 + dt.timedelta(seconds=6), 200, body({"id": "P3"})),
    ]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(page_rows(), OFFER_PAGES)


def test_ingest_pages_order_and_skips(pages):
    rows = ingest_pages(pages, partitions=3).orderBy("ingest_order").collect()
    assert [(r.source_file.split("/")[-1], r.position, r.ingest_order, r.id) for r in rows] == [
        ("start=0.json", 0, 1, "P1"), ("start=0.json", 1, 2, "P2"),
        ("start=150.json", 0, 3, "P1"), ("start=150.json", 1, 4, None),
        ("start=0.retry1.json", 0, 5, "P1"), ("start=0.retry1.json", 1, 6, "P2"),
        ("start=300.json", 0, 7, "P3"),
    ]
    first = rows[0]
    assert first.lieuTravail.codePostal == "75001" and first.lieuTravail.commune is None
    assert rows[1].nombrePostes == 2


def test_pages_to_raw_keeps_first_arrival(pages):
    raw = {r.id: r for r in pages_to_raw(pages).collect()}
    assert set(raw) == {"P1", "P2", "P3", None}
    assert raw["P1"].intitule == "Data Engineer" and raw["P1"].source_file.endswith("run=1/start=0.json")
    assert raw["P1"].position == 0


def test_pages_to_raw_independent_of_file_order(pages):
    a = sorted((r.id or "", r.source_file) for r in pages_to_raw(pages).collect())
    b = sorted((r.id or "", r.source_file) for r in pages_to_raw(pages.repartition(5).orderBy(F.rand(3))).collect())
    assert a == b


def test_collect_writes_nothing_without_offers(spark, scratch):
    target = os.path.join(scratch, "raw")
    empty = spark.createDataFrame([r for r in page_rows() if "resultats" not in r[6] or r[6].endswith('"')], OFFER_PAGES)
    assert stages.collect_pages_to_raw(spark, empty, target).count() == 0
    assert not os.path.exists(target)


def test_resume_and_run_report(spark, pages):
    runs = spark.createDataFrame([
        (1, "Python SQL", T0, T0 + dt.timedelta(seconds=90), 3, 150, "completed", None),
        (2, "dbt", T0, None, 3, 150, "stopped", "interrupted"),
        (3, "data", T0, None, 2, 150, "failed", "HTTP 500"),
    ], COLLECTION_RUNS)
    resume = [tuple(r) for r in collection.resume_incomplete_runs(runs, pages).collect()]
    assert resume == [(2, "dbt", "stopped", 1, 0)]
    raw = raw_frame(spark, end_to_end_rows())
    report = {r.run_id: r for r in collection.run_collection_report(runs, raw, pages).collect()}
    assert report[1].raw_rows == 6 and report[1].page_offers == 6 and report[1].duration_s == 90.0
    assert report[2].raw_rows == 0 and report[2].page_offers == 1 and report[2].duration_s is None
    assert report[3].page_offers == 0


def test_incremental_merge_is_idempotent(spark, scratch, pages):
    base_path = os.path.join(scratch, "base")
    raw_frame(spark, end_to_end_rows()).write.parquet(base_path)
    table = stages.RawTable((base_path,), os.path.join(scratch, "increments"))
    first = sorted((r.id or "", r.origin) for r in stages.incremental_raw_merge(spark, table, pages).collect())
    again = sorted((r.id or "", r.origin) for r in stages.incremental_raw_merge(spark, table, pages).collect())
    assert first == again
    ids = [i for i, _ in first]
    assert len(ids) == len(set(ids))
    assert ("A", "offers_raw") in first and ("P1", "land/run=1/start=0.json") in first
    # The base holds no null id, so the page offer without id is a new key.
    assert ("", "land/run=1/start=150.json") in first
    merged = stages.merged_raw_rows(spark, table)
    assert merged.count() == 6 + 4


def test_validate_and_quarantine(spark, scratch):
    rows = end_to_end_rows() + [end_to_end_rows()[0]]
    rows.append(tuple([None] + list(end_to_end_rows()[1][1:13]) + [7] + list(end_to_end_rows()[1][14:])))
    raw = raw_frame(spark, rows)
    out = {r.ingest_seq: r.reason for r in stages.validate_and_quarantine(
        raw, os.path.join(scratch, "valid"), os.path.join(scratch, "bad")).collect()}
    assert out == {1: None, 2: None, 3: None, 4: None, 5: "bad_date", 6: None, 7: "null_id"}
    valid = spark.read.parquet(os.path.join(scratch, "valid"))
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    assert valid.count() + bad.count() == 7
    assert valid.columns == RAW.fieldNames()


def test_raw_roundtrip_and_failures(spark, scratch):
    target = os.path.join(scratch, "raw")
    with pytest.raises(Exception):
        files.read_raw(spark, target)
    assert files.write_raw(raw_frame(spark, end_to_end_rows()), target)
    assert not files.write_raw(raw_frame(spark, []), target)
    back = files.read_raw(spark, target)
    assert back.count() == 6 and back.schema == RAW
    empty = os.path.join(scratch, "empty")
    raw_frame(spark, []).write.parquet(empty)
    with pytest.raises(files.EmptyTableError):
        files.read_raw(spark, empty)


def test_clean_stage_and_exports(spark, scratch):
    raw_path = os.path.join(scratch, "raw")
    raw_frame(spark, end_to_end_rows()).write.parquet(raw_path)
    result = stages.clean_raw_to_offers(spark, raw_path, os.path.join(scratch, "clean"))
    assert [tuple(r) for r in result.summary.collect()] == [(5, 3, 4, 2)]
    again = stages.clean_raw_to_offers(spark, raw_path, os.path.join(scratch, "clean"))
    assert again.clean.count() == 5
    report = {r.export: (r.row_count, r.columns) for r in
              stages.model_and_export(spark, os.path.join(scratch, "clean"), os.path.join(scratch, "out")).collect()}
    assert report["export_fact_offers"] == (5, 19)
    assert report["export_fact_offer_skills"] == (7, 7)
    assert report["kpi_geo"] == (3, 4)
    assert report["kpi_weekly_trend"] == (4, 4)
    assert spark.sql("SELECT count(*) FROM fact_offer_skills").first()[0] == 7
    geo = os.path.join(scratch, "out", "exports", "kpi_geo")
    part = [f for f in os.listdir(geo) if f.startswith("part-")]
    assert len(part) == 1
    text = open(os.path.join(geo, part[0]), "rb").read()
    assert text.startswith("﻿department,nb_offres".encode("utf-8"))
    assert text.decode("utf-8").splitlines()[1:] == ["75,2,39000.0,50.0", "69,1,,100.0", "No,1,,0.0"]
    with pytest.raises(Exception):
        stages.model_and_export(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out2"))


def test_csv_quoting(spark, scratch):
    df = spark.createDataFrame([("06", ' a "q" ', None, ""), ("2A", "x,y", "z", " ")], "d string, t string, n string, e string")
    files.write_csv(df, os.path.join(scratch, "c"), single_file=True)
    part = [f for f in os.listdir(os.path.join(scratch, "c")) if f.startswith("part-")][0]
    lines = open(os.path.join(scratch, "c", part), encoding="utf-8-sig").read().splitlines()
    assert lines == ["d,t,n,e", '06," a ""q"" ",,', '2A,"x,y",z, ']


def test_run_all_stages(spark, scratch, pages):
    base_path = os.path.join(scratch, "base")
    raw_frame(spark, end_to_end_rows()).write.parquet(base_path)
    table = stages.RawTable((base_path,), os.path.join(scratch, "inc"))
    out = {r.export: r.row_count for r in stages.run_all_stages(spark, table, pages, os.path.join(scratch, "run")).collect()}
    assert out["export_fact_offers"] == 9
    rerun = {r.export: r.row_count for r in stages.run_all_stages(spark, table, pages, os.path.join(scratch, "run")).collect()}
    assert rerun == out
    with pytest.raises(stages.StageError):
        stages.run_all_stages(spark, stages.RawTable((os.path.join(scratch, "nope"),), os.path.join(scratch, "inc2")),
                              pages, os.path.join(scratch, "run2"))


def test_flatten_drops_unusable_pages(pages):
    assert flatten_pages(pages).count() == 7


def test_incremental_merge_finishes_after_a_stop(spark, scratch, pages):
    base_path = os.path.join(scratch, "base")
    raw_frame(spark, end_to_end_rows()).write.parquet(base_path)
    table = stages.RawTable((base_path,), os.path.join(scratch, "increments"))
    full = sorted((r.id or "", r.origin) for r in stages.incremental_raw_merge(spark, table, pages).collect())
    # A run stopped half-way leaves part of its increment behind.
    key = stages._batch_key(pages)
    target = os.path.join(table.increments, f"batch={key}")
    partial = spark.read.parquet(target).limit(1)
    staged = os.path.join(scratch, "partial")
    partial.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(target)
    assert spark.read.parquet(target).count() == 1
    again = sorted((r.id or "", r.origin) for r in stages.incremental_raw_merge(spark, table, pages).collect())
    assert again == full
