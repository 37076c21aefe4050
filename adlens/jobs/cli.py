"""Command-line jobs, meant for ``spark-submit``.

Usage: ``spark-submit adlens/jobs/cli.py <job> [options]`` (or ``python -m
adlens.jobs.cli``). Inputs are paths: the typed event table as Parquet, the
raw log, app dictionary and stop words as text, the area cache as Parquet.
Connection details for databases are passed as options, never stored.

Jobs:

* ``convert-log RAW OUT``: type the raw text log and write it as Parquet;
  optionally export region counts as JSON, partitioned Parquet and a database table.
* ``report NAME EVENTS``: a funnel report (location, channel, device, network,
  carrier, os, media) printed as lines; optionally written or appended to a database.
* ``all-reports EVENTS OUT``: all seven reports in one pass, one folder per report.
* ``daily-location EVENTS OUT``: funnel by day, province and city, replacing the days it holds.
* ``user-report RAW``: per-identifier funnel from the raw log, written with ``--out``,
  else its first rows shown.
* ``area-cache EVENTS CACHE STORE --resolver MODULE:FUNCTION``: keep the stored business-area
  cache current, one run per event day.
* ``profiles EVENTS OUT``: user profiles from events, app dictionary and stop words.
* ``daily-profiles EVENTS STORE``: upsert one day's profiles into the profile store,
  keyed by primary ID or (``--by-id-list``) by the full identifier list.
* ``unified-profiles EVENTS OUT``: profiles merged across linked identifiers.
* ``segments PROFILES OUT``: divide the users of a profile table into audience segments.
* ``click-model EVENTS MODEL OUT``: learn from earlier days how likely impressions are to be
  clicked, store the model and score the newest day.
* ``erase-people EVENTS PROFILES REQUESTS OUT``: write the events and stored profiles that remain
  after deletion requests, given as text with one user ID a line.
* ``publish-app-dict DICT STORE``: upsert the dictionary into a keyed store.
* ``top-authors OUT``: top 100 song authors from database or Parquet tables.
* ``stream-location EVENTS_DIR TABLE CHECKPOINT``: running province and city totals.
* ``stream-hourly EVENTS_DIR TABLE CHECKPOINT``: hourly event-time funnel, optionally
  finalizing hours after ``--lateness``.
* ``stream-profiles EVENTS_DIR STORE SUMS CHECKPOINT``: merge streamed events into the
  daily profile store.

* ``query NAME FOLDER OUT``: run any named query over a folder of tables and write it as Parquet.
* ``plan NAME FOLDER``: print the formatted physical plan of a named query.

Stream jobs run until stopped, or with ``--once`` until the files present are processed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import clicks, erasure, funnel, geo, graph, playlists, profiles, segments, stores
from adlens.operators.geo import area_lists
from adlens.plans.profiles import run_day
from adlens.plans.registry import QUERIES
from adlens.session import build_session
from adlens.sources import jdbc, sinks
from adlens.sources.dictionaries import read_app_dict, read_stop_words
from adlens.sources.events import read_events
from adlens.sources.raw_log import convert_log, read_ad_log
from adlens.sources.store import KeyedStore
from adlens.streaming import events as st

REPORT_KEYS = {
    "location": ["provincename", "cityname"],
    "channel": ["adplatformproviderid"],
    "device": ["devicetype", "device"],
    "network": ["networkmannername"],
    "carrier": ["ispname"],
    "os": ["client", "os"],
    "media": ["app"],
}


def _jdbc_options(args) -> dict[str, str]:
    opts = {}
    if args.jdbc_user:
        opts["user"] = args.jdbc_user
    if args.jdbc_password:
        opts["password"] = args.jdbc_password
    if args.jdbc_driver:
        opts["driver"] = args.jdbc_driver
    return opts


def _add_jdbc(parser: argparse.ArgumentParser, table: str | None = None) -> None:
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-table", default=table)
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver")


def _print_lines(report: DataFrame, keys: list[str]) -> None:
    for line in sinks.iter_lines(sinks.report_lines(report, keys)):
        print(line)


def _report(spark: SparkSession, name: str, events: DataFrame, app_dict: str | None) -> DataFrame:
    if name == "media":
        if not app_dict:
            raise SystemExit("the media report needs --app-dict")
        return funnel.media_report(events, read_app_dict(spark, app_dict, trimmed=True))
    return getattr(funnel, f"{name}_report")(events)


def _areas(spark: SparkSession, path: str | None) -> DataFrame:
    if path:
        return area_lists(spark.read.parquet(path))
    return spark.createDataFrame([], "geohash string, areas array<string>")


def _await(spark: SparkSession, once: bool) -> None:
    if not once:
        spark.streams.awaitAnyTermination()


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run one job, on ``spark`` or on a new session."""
    parser = argparse.ArgumentParser(prog="adlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("convert-log")
    p.add_argument("raw")
    p.add_argument("out")
    p.add_argument("--region-json")
    p.add_argument("--region-parquet")
    _add_jdbc(p, "region_counts")

    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(REPORT_KEYS))
    p.add_argument("events")
    p.add_argument("--app-dict")
    p.add_argument("--out")
    p.add_argument("--no-print", action="store_true")
    _add_jdbc(p)

    p = sub.add_parser("all-reports")
    p.add_argument("events")
    p.add_argument("out")
    p.add_argument("--app-dict", required=True)

    p = sub.add_parser("daily-location")
    p.add_argument("events")
    p.add_argument("out")

    p = sub.add_parser("user-report")
    p.add_argument("raw")
    p.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    p.add_argument("--out", help="write the full report here as Parquet")

    p = sub.add_parser("area-cache")
    p.add_argument("events")
    p.add_argument("cache")
    p.add_argument("store")
    p.add_argument("--resolver", required=True,
                   help="module:function that returns a resolver (lon, lat) -> JSON text")

    p = sub.add_parser("profiles")
    p.add_argument("events")
    p.add_argument("out")
    p.add_argument("--app-dict", required=True)
    p.add_argument("--stop-words", required=True)

    p = sub.add_parser("daily-profiles")
    p.add_argument("events")
    p.add_argument("store")
    p.add_argument("--stop-words", required=True)
    p.add_argument("--area-cache")
    p.add_argument("--day", default=None)
    p.add_argument("--by-id-list", action="store_true",
                   help="key cells by the full identifier list instead of the primary ID")

    p = sub.add_parser("unified-profiles")
    p.add_argument("events")
    p.add_argument("out")
    p.add_argument("--stop-words", required=True)
    p.add_argument("--area-cache")

    p = sub.add_parser("segments")
    p.add_argument("profiles")
    p.add_argument("out")
    p.add_argument("--count", type=int, default=8, help="number of segments")

    p = sub.add_parser("click-model")
    p.add_argument("events")
    p.add_argument("model")
    p.add_argument("out")

    p = sub.add_parser("erase-people")
    p.add_argument("events")
    p.add_argument("profiles")
    p.add_argument("requests")
    p.add_argument("out")
    p.add_argument("--hubs", help="the hubs folder of the last run, so that placeholders stay known")

    p = sub.add_parser("publish-app-dict")
    p.add_argument("dict")
    p.add_argument("store")
    p.add_argument("--namespace")

    p = sub.add_parser("top-authors")
    p.add_argument("out")
    p.add_argument("--playlists", help="Parquet path, or a table name with --jdbc-url")
    p.add_argument("--songs", help="Parquet path, or a table name with --jdbc-url")
    _add_jdbc(p, "top_authors")

    p = sub.add_parser("stream-location")
    p.add_argument("events_dir")
    p.add_argument("table")
    p.add_argument("checkpoint")
    p.add_argument("--once", action="store_true")
    p.add_argument("--interval", default="1 minute")

    p = sub.add_parser("stream-hourly")
    p.add_argument("events_dir")
    p.add_argument("table")
    p.add_argument("checkpoint")
    p.add_argument("--lateness")
    p.add_argument("--once", action="store_true")
    p.add_argument("--interval", default="1 minute")

    p = sub.add_parser("stream-profiles")
    p.add_argument("events_dir")
    p.add_argument("store")
    p.add_argument("sums")
    p.add_argument("checkpoint")
    p.add_argument("--stop-words", required=True)
    p.add_argument("--area-cache")
    p.add_argument("--once", action="store_true")
    p.add_argument("--interval", default="1 minute")

    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("folder")
    p.add_argument("out")

    p = sub.add_parser("plan")
    p.add_argument("name")
    p.add_argument("folder")

    args = parser.parse_args(argv)
    spark = spark or build_session(f"adlens-{args.job}")

    if args.job == "convert-log":
        typed = read_ad_log(spark, args.raw)
        convert_log(typed, args.out)
        counts = funnel.region_counts(spark.read.parquet(args.out))
        if args.region_json:
            sinks.write_json(counts, args.region_json, files=4)
        if args.region_parquet:
            sinks.write_partitioned(counts, args.region_parquet, ["provincename", "cityname"])
        if args.jdbc_url:
            jdbc.write_table(counts, args.jdbc_url, args.jdbc_table, _jdbc_options(args))
    elif args.job == "report":
        report = _report(spark, args.name, read_events(spark, args.events), args.app_dict)
        if args.out:
            report.write.mode("overwrite").parquet(args.out)
            report = spark.read.parquet(args.out)
        if not args.no_print:
            _print_lines(report, REPORT_KEYS[args.name])
        if args.jdbc_url:
            jdbc.write_table(report, args.jdbc_url, args.jdbc_table or f"{args.name}_report",
                             _jdbc_options(args))
    elif args.job == "all-reports":
        reports = funnel.all_dimension_reports(read_events(spark, args.events),
                                               read_app_dict(spark, args.app_dict, trimmed=True))
        sinks.write_partitioned(reports, args.out, ["report"], mode="overwrite")
    elif args.job == "daily-location":
        daily = funnel.daily_location_report(read_events(spark, args.events))
        sinks.replace_partitions(daily, args.out, ["day"])
    elif args.job == "user-report":
        report = funnel.user_report(read_ad_log(spark, args.raw))
        if args.out:
            report.write.parquet(args.out)
        else:
            report.show(args.rows, truncate=False)
    elif args.job == "area-cache":
        module, function = args.resolver.split(":")
        geo.area_cache_upkeep(read_events(spark, args.events), spark.read.parquet(args.cache),
                              getattr(importlib.import_module(module), function)(), args.store)
    elif args.job == "profiles":
        prof = profiles.user_profiles(read_events(spark, args.events),
                                      read_app_dict(spark, args.app_dict),
                                      read_stop_words(spark, args.stop_words))
        prof.write.mode("overwrite").parquet(args.out)
    elif args.job == "daily-profiles":
        day = args.day or run_day()
        events, stop = read_events(spark, args.events), read_stop_words(spark, args.stop_words)
        if args.by_id_list:
            daily = profiles.id_set_area_profiles(events, stop, _areas(spark, args.area_cache), day)
            store = KeyedStore(spark, args.store, ["user_ids", "day"], partition_by="day")
            stores.upsert_id_set_profiles(store, daily, note=f"day {day}")
        else:
            daily = profiles.daily_profiles(events, stop, _areas(spark, args.area_cache), day)
            store = KeyedStore(spark, args.store, ["user_id", "day"], partition_by="day")
            stores.upsert_daily_profiles(store, daily, note=f"day {day}")
    elif args.job == "unified-profiles":
        events = read_events(spark, args.events)
        unified = profiles.unified_profiles(events, graph.identity_components(events),
                                            read_stop_words(spark, args.stop_words),
                                            _areas(spark, args.area_cache))
        unified.write.mode("overwrite").parquet(args.out)
    elif args.job == "segments":
        segments.audience_segments(spark.read.parquet(args.profiles), args.count, args.out)
    elif args.job == "click-model":
        clicks.click_probability(read_events(spark, args.events), args.model).write.parquet(args.out)
    elif args.job == "erase-people":
        erasure.erase_people(spark.read.parquet(args.events), spark.read.parquet(args.profiles),
                             spark.read.text(args.requests).withColumnRenamed("value", "user_id"), args.out,
                             hubs=spark.read.parquet(args.hubs) if args.hubs else None)
    elif args.job == "publish-app-dict":
        keys = ["namespace", "appid"] if args.namespace else ["appid"]
        stores.publish_app_dict(KeyedStore(spark, args.store, keys),
                                read_app_dict(spark, args.dict), namespace=args.namespace)
    elif args.job == "top-authors":
        if args.jdbc_url:
            lists = jdbc.read_table(spark, args.jdbc_url, args.playlists, _jdbc_options(args))
            songs = jdbc.read_table(spark, args.jdbc_url, args.songs, _jdbc_options(args))
        else:
            lists, songs = spark.read.parquet(args.playlists), spark.read.parquet(args.songs)
        top = playlists.top_song_authors(playlists.songs_per_author(lists, songs))
        top.write.mode("overwrite").parquet(args.out)
        if args.jdbc_url:
            jdbc.write_table(spark.read.parquet(args.out).select("song_author", "song_count"),
                             args.jdbc_url, args.jdbc_table, _jdbc_options(args))
    elif args.job in ("query", "plan"):
        if args.name not in QUERIES:
            raise SystemExit(f"unknown query {args.name!r}; known: {', '.join(sorted(QUERIES))}")
        result = QUERIES[args.name](spark, args.folder)
        if args.job == "plan":
            result.explain("formatted")
        else:
            result.write.mode("errorifexists").parquet(args.out)
    elif args.job == "stream-location":
        st.location_totals(spark, st.event_stream(spark, args.events_dir), args.table,
                           args.checkpoint, trigger_once=args.once, interval=args.interval)
        _await(spark, args.once)
    elif args.job == "stream-hourly":
        st.hourly_funnel(spark, st.event_stream(spark, args.events_dir), args.table,
                         args.checkpoint, lateness=args.lateness, trigger_once=args.once,
                         interval=args.interval)
        _await(spark, args.once)
    elif args.job == "stream-profiles":
        store = KeyedStore(spark, args.store, ["user_id", "day"], partition_by="day")
        st.daily_profile_stream(spark, st.event_stream(spark, args.events_dir),
                                read_stop_words(spark, args.stop_words),
                                _areas(spark, args.area_cache), store, args.sums,
                                args.checkpoint, trigger_once=args.once, interval=args.interval)
        _await(spark, args.once)


def main() -> None:
    """Run the job named on the command line."""
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
