"""Command-line jobs and keyed stores: round trips and reruns."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import shutil

from pyspark.sql import functions as F

from adlens.jobs.cli import run
from adlens.operators import geo
from adlens.operators.funnel import funnel_totals
from adlens.plans.registry import QUERIES
from adlens.sources import sinks
from adlens.sources.events import read_events
from adlens.sources.store import KeyedStore
from tests.conftest import data_dir
from tests.helpers import standin_resolver


def _text(spark, table: str, column: str, folder: str) -> str:
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    rows.orderBy(rows.columns[0]).select(column).coalesce(1).write.text(folder)
    return folder


def test_convert_log_and_exports(spark, workdir):
    raw = _text(spark, "bid_log_lines", "line", f"{workdir}/raw")
    run(["convert-log", raw, f"{workdir}/typed", "--region-json", f"{workdir}/json",
         "--region-parquet", f"{workdir}/regions"], spark)
    typed = spark.read.parquet(f"{workdir}/typed")
    assert len(typed.columns) == 85
    counts = spark.read.json(f"{workdir}/json")
    assert counts.agg(F.sum("ct")).first()[0] == typed.count()
    assert len(glob.glob(f"{workdir}/json/part-*")) == 4
    assert spark.read.parquet(f"{workdir}/regions").agg(F.sum("ct")).first()[0] == typed.count()


def test_report_prints_lines(spark, workdir):
    events = os.path.join(data_dir("sf0.001"), "ad_events.parquet")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        run(["report", "os", events], spark)
    lines = out.getvalue().strip().split("\n")
    assert len(lines) == spark.read.parquet(events).select("client").distinct().count()
    keys, *measures = lines[0].split(" ")
    assert len(keys.split(",")) == 2 and len(measures) == 9


def test_all_reports_one_folder_each(spark, workdir):
    events = os.path.join(data_dir("sf0.001"), "ad_events.parquet")
    apps = _text(spark, "app_dict_lines", "line", f"{workdir}/apps")
    run(["all-reports", events, f"{workdir}/reports", "--app-dict", apps], spark)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{workdir}/reports/report=*"))
    assert folders == sorted(f"report={r}" for r in
                             ["location", "channel", "device", "network", "carrier", "os", "media"])


def test_daily_location_rerun_replaces(spark, workdir):
    events = os.path.join(data_dir("sf0.001"), "ad_events.parquet")
    run(["daily-location", events, f"{workdir}/daily"], spark)
    first = spark.read.parquet(f"{workdir}/daily").count()
    run(["daily-location", events, f"{workdir}/daily"], spark)
    assert spark.read.parquet(f"{workdir}/daily").count() == first


def test_store_upsert_keeps_other_keys(spark, workdir):
    store = KeyedStore(spark, f"{workdir}/store", ["user_id", "day"])
    assert store.read() is None
    rows = "user_id string, day string, tags string"
    store.upsert(spark.createDataFrame([("a", "d1", "x,1"), ("b", "d1", "y,1")], rows))
    store.upsert(spark.createDataFrame([("a", "d1", "z,2")], rows))
    got = {(r["user_id"], r["day"]): r["tags"] for r in store.read().collect()}
    assert got == {("a", "d1"): "z,2", ("b", "d1"): "y,1"}
    again = store.upsert(spark.createDataFrame([("a", "d1", "z,2")], rows))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, store.read().collect()))
    assert store.version() == 3


def test_daily_profile_store_jobs(spark, workdir):
    events = os.path.join(data_dir("sf0.001"), "ad_events.parquet")
    stop = _text(spark, "stop_words", "word", f"{workdir}/stop")
    cache = os.path.join(data_dir("sf0.001"), "area_cache.parquet")
    for flag in ([], ["--by-id-list"]):
        store = f"{workdir}/store{len(flag)}"
        args = ["daily-profiles", events, store, "--stop-words", stop, "--area-cache", cache,
                "--day", "2026-03-05", *flag]
        run(args, spark)
        keys = ["user_ids", "day"] if flag else ["user_id", "day"]
        first = KeyedStore(spark, store, keys).read()
        run(args, spark)
        again = KeyedStore(spark, store, keys).read()
        assert first.count() == again.count() == first.select(*keys).distinct().count()
        assert first.exceptAll(again).count() == 0


def test_store_rewrites_only_touched_partitions(spark, workdir):
    store = KeyedStore(spark, f"{workdir}/parted", ["user_id", "day"], partition_by="day")
    rows = "user_id string, day string, tags string"
    store.upsert(spark.createDataFrame([("a", "d1", "x,1"), ("b", "d2", "y,1")], rows))
    before = store.partitions()
    store.upsert(spark.createDataFrame([("c", "d2", "z,1")], rows))
    after = store.partitions()
    changed = {part for part in after if before.get(part) != after[part]}
    assert len(before) == len(after) == 2 and len(changed) == 1
    got = sorted(tuple(r) for r in store.read().collect())
    assert got == [("a", "d1", "x,1"), ("b", "d2", "y,1"), ("c", "d2", "z,1")]


def test_store_ignores_unlogged_versions(spark, workdir):
    store = KeyedStore(spark, f"{workdir}/safe", ["k"])
    store.commit(spark.createDataFrame([("a", 1)], "k string, v int"))
    # A half-finished run: data written into a new version folder, never logged.
    spark.createDataFrame([("b", 2)], "k string, v int").write.parquet(f"{workdir}/safe/v00000002-crashed/data")
    assert [tuple(r) for r in store.read().collect()] == [("a", 1)]
    assert store.version() == 1


def test_stream_location_job_once(spark, workdir):
    events = os.path.join(data_dir("sf0.001"), "ad_events.parquet")
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    shutil.copyfile(events, f"{landing}/part-0.parquet")
    run(["stream-location", landing, f"{workdir}/table", f"{workdir}/ckpt", "--once"], spark)
    totals = KeyedStore(spark, f"{workdir}/table", []).read()
    expected = funnel_totals(read_events(spark, events)).where("rules = 'report'").first()
    assert totals.agg(F.sum("clicks")).first()[0] == expected["clicks"]


def test_top_authors_job_from_parquet(spark, workdir):
    folder = data_dir("sf0.001")
    run(["top-authors", f"{workdir}/top", "--playlists", f"{folder}/playlists.parquet",
         "--songs", f"{folder}/playlist_songs.parquet"], spark)
    top = spark.read.parquet(f"{workdir}/top").orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 100
    counts = [r["song_count"] for r in top]
    assert counts == sorted(counts, reverse=True)


def test_user_report_job_shows_rows(spark, workdir):
    raw = _text(spark, "bid_log_lines", "line", f"{workdir}/raw")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        run(["user-report", raw, "--rows", "5"], spark)
    assert "raw_id" in out.getvalue()


def test_query_and_plan_jobs(spark, workdir):
    folder = data_dir("sf0.001")
    run(["query", "region_counts", folder, f"{workdir}/regions"], spark)
    assert spark.read.parquet(f"{workdir}/regions").columns == ["ct", "provincename", "cityname"]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        run(["plan", "region_counts", folder], spark)
    assert "HashAggregate" in out.getvalue()


def test_user_report_job_writes_every_row(spark, workdir):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/bid_log_lines.parquet").orderBy("line_no").select("line")
    lines.write.text(f"{workdir}/raw")
    run(["user-report", f"{workdir}/raw", "--out", f"{workdir}/users"], spark)
    written = spark.read.parquet(f"{workdir}/users")
    assert sorted(map(str, written.collect())) == sorted(map(str, QUERIES["user_report"](spark, folder).collect()))


def test_partitioned_counts_read_back_as_written(spark, workdir):
    report = spark.createDataFrame([("", "007", 2), ("x", "", 1), ("5", "12", 3)],
                                   "provincename string, cityname string, ct bigint")
    keys = ["provincename", "cityname"]
    sinks.write_partitioned(report, f"{workdir}/counts", keys)
    back = sinks.read_partitioned(spark, f"{workdir}/counts", report.schema, keys)
    assert sorted(map(tuple, back.select(report.columns).collect())) == sorted(map(tuple, report.collect()))


def resolver_for_jobs():
    return standin_resolver()[0]


def test_area_cache_job_goes_on_from_the_stored_cache(spark, workdir):
    folder = data_dir("sf0.001")
    job = ["area-cache", f"{folder}/ad_events.parquet", f"{folder}/area_cache.parquet", f"{workdir}/areas",
           "--resolver", "tests.test_jobs:resolver_for_jobs"]
    run(job, spark)
    first = {r.geohash: r for r in geo.area_store(spark, f"{workdir}/areas").read().collect()}
    assert any(r.lookups for r in first.values())
    run(job, spark)
    second = {r.geohash: r for r in geo.area_store(spark, f"{workdir}/areas").read().collect()}
    assert all(second[g].lookups == r.lookups for g, r in first.items() if r.areas is not None)
