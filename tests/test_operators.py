"""Hand-worked cases for the operators, on small tables built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from adlens.functions.geo import geohash
from adlens.operators import funnel, geo, graph, identity, profiles, tags
from adlens.sources import dictionaries
from adlens.sources.raw_log import parse_log_lines
from tests.helpers import event_rows, log_line, standin_resolver

FUNNEL_CASES = [
    # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid -> report, sql
    ((1, 1, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 3, 0, 0, 0, 0, 0), (1, 1, 1, 0, 0, 0, 0, 0, 0), (1, 1, 1, 0, 0, 0, 0, 0, 0)),
    ((1, 4, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0)),
    ((2, 0, 1, 1, 0, 1, 7), (0, 0, 0, 0, 1, 1, 0, 2, 1), (0, 0, 0, 0, 1, 1, 0, 2, 1)),
    ((2, 0, 1, 1, 1, 1, 7), (0, 0, 0, 1, 0, 1, 0, 0, 0), (0, 0, 0, 1, 1, 1, 0, 2, 1)),
    ((3, 0, 1, 1, 0, 1, 0), (0, 0, 0, 0, 0, 0, 1, 2, 1), (0, 0, 0, 0, 0, 0, 1, 2, 1)),
    ((3, 0, 0, 1, 1, 1, 7), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
]
FLAGS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid"]


@pytest.mark.parametrize("inputs,report,sql", FUNNEL_CASES)
def test_funnel_rules(spark, inputs, report, sql):
    row = dict(zip(FLAGS, inputs), winprice=2000.0, adpayment=1000.0)
    measures = funnel.event_funnel_measures(event_rows(spark, [row])).collect()
    got = {r["rules"]: tuple(r[m] for m in funnel.MEASURES) for r in measures}
    assert got["report"] == tuple(float(x) if i >= 7 else x for i, x in enumerate(report))
    assert got["sql"] == tuple(float(x) if i >= 7 else x for i, x in enumerate(sql))


def test_reports_agree_on_grand_totals(spark):
    rows = [dict(zip(FLAGS, c[0]), winprice=2000.0 + i, adpayment=1000.0, provincename=p,
                 devicetype=i % 4, client=i % 5, appname=a)
            for i, (c, p, a) in enumerate(zip(FUNNEL_CASES * 3, ["P", "P ", ""] * 7, ["x", "", " "] * 7))]
    df = event_rows(spark, rows)
    apps = spark.createDataFrame([("", "named")], "appid string, appname string")
    totals = funnel.funnel_totals(df).where("rules = 'report'").first()
    for report in (funnel.location_report(df), funnel.device_report(df), funnel.os_report(df),
                   funnel.media_report(df, apps)):
        sums = report.agg(*[F.sum(m).alias(m) for m in funnel.MEASURES]).first()
        for m in funnel.MEASURES:
            assert sums[m] == pytest.approx(totals[m])
    one_pass = funnel.all_dimension_reports(df, apps)
    per_report = one_pass.groupBy("report").agg(F.sum("wins").alias("wins"), F.sum("spend").alias("spend"))
    for r in per_report.collect():
        assert r["wins"] == totals["wins"]
        assert r["spend"] == pytest.approx(totals["spend"])


def test_device_labels_after_grouping(spark):
    df = event_rows(spark, [{"devicetype": d} for d in (0, 1, 2, 3, 3)])
    rows = {r["devicetype"]: r["device"] for r in funnel.device_report(df).collect()}
    assert rows == {0: "其他", 1: "手机", 2: "平板", 3: "其他"}


def test_raw_log_field_counts_and_numbers(spark):
    # Deliberately malformed log lines, made up for this test.
    lines = [
        log_line({"sessionid": "short"}, 84),
        log_line({"sessionid": "exact", "requestmode": "+7"}, 85),
        log_line({"sessionid": "long", "requestmode": "1.5"}, 86),
        log_line({"sessionid": "big", "requestmode": "2147483648"}),
        log_line({"sessionid": "space", "requestmode": " 12", "winprice": " 12.5 "}),
        log_line({"sessionid": "wide", "requestmode": "１２", "winprice": "1e3"}),
        log_line({"sessionid": "inf", "winprice": "inf", "adpayment": "Infinity"}),
        log_line({"sessionid": "hex", "winprice": "0x10", "adpayment": "2.5d"}),
        "," * 84,
        "," * 85,
        "",
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    out = {r["sessionid"]: r for r in parse_log_lines(df).collect()}
    assert "short" not in out
    # seven named lines plus the line of 85 commas (86 empty fields); 84 commas and '' drop out
    assert len(out) == 8 and "" in out
    assert out["exact"]["requestmode"] == 7
    assert out["long"]["requestmode"] == 0
    assert out["big"]["requestmode"] == 0
    assert out["space"]["requestmode"] == 0
    assert out["space"]["winprice"] == 12.5
    assert out["wide"]["requestmode"] == 0
    assert out["wide"]["winprice"] == 1000.0
    assert out["inf"]["winprice"] == 0.0
    assert out["inf"]["adpayment"] == float("inf")
    assert out["hex"]["winprice"] == 0.0
    assert out["hex"]["adpayment"] == 2.5


def test_tags_hand_worked(spark):
    df = event_rows(spark, [
        {"adspacetype": 3, "client": 2, "networkmannername": "Wifi", "ispname": "联通",
         "keywords": "ab|abc|abc|abcdefgh|abcdefghi| abc|stop"},
        {"adspacetype": 12, "adspacetypename": "banner", "provincename": "P ", "cityname": "未知"},
        {"adspacetype": 0, "adspacetypename": "　", "provincename": "\t"},
        {"adspacetype": 105},
    ])
    stop = spark.createDataFrame([("stop",), ("abc ",)], "word string")
    got = (profiles.event_tags(df, ["slot", "device", "keyword", "region"], stop=stop)
           .groupBy("sessionid").agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    tags_by = {r["sessionid"]: r["tags"] for r in got.collect()}
    assert tags_by["s0"] == sorted(["LC03", "D00010002", "D00020005", "D00030002",
                                    "Kabc", "Kabc", "Kabcdefgh", "K abc"])
    assert tags_by["s1"] == sorted(["LC12", "LNbanner", "D00010004", "D00020005", "D00030004",
                                    "ZPP ", "ZC未知"])
    assert tags_by["s2"] == sorted(["D00010004", "D00020005", "D00030004"])
    assert "LC105" in tags_by["s3"]


def test_identifier_rules(spark):
    # Device identifiers made up for this test.
    df = event_rows(spark, [
        {"idfa": "x", "openudid": "y"},
        {"imei": " ", "mac": "　", "idfamd5": "z"},
        {"imei": "\t"},
        {},
    ])
    primary = {r["sessionid"]: r["user_id"] for r in identity.primary_ids(df).collect()}
    assert primary == {"s0": "OPEN: y", "s1": "ID5: z"}
    raw = {r["sessionid"]: r["raw_id"] for r in identity.raw_ids(df).collect()}
    assert raw == {"s0": "x", "s1": " ", "s2": "\t", "s3": None}
    lists = {r["sessionid"]: r["user_ids"] for r in identity.all_id_lists(df).collect()}
    assert lists == {"s0": ["OD: y", "ID: x"], "s1": ["IDM: z"]}
    counts = {r["sessionid"]: r["n_ids"] for r in identity.identified_events(df).collect()}
    assert counts == {"s0": 2, "s1": 3, "s2": 1}


def test_app_dictionary_last_line_wins_and_trim(spark):
    lines = spark.createDataFrame([
        (1, "1\tOld\tc\tv\tA1\turl"),
        (2, "2\t New \tc\tv\tA1 \t"),
        (3, "3\tNew\tc\tv\tA1"),
        (4, "4\tfour\tc\tv"),
        (5, "5\tx\tc\tv\t\t\t"),
    ], "line_no bigint, line string")
    plain = {r["appid"]: r["appname"] for r in dictionaries.app_dict(lines).collect()}
    assert plain == {"A1": "New", "A1 ": " New ", "": "x"}
    trimmed = {r["appid"]: r["appname"] for r in dictionaries.app_dict_trimmed(lines).collect()}
    assert trimmed == {"A1": "New"}


def test_geohash_known_point(spark):
    df = spark.createDataFrame([(113.264385, 23.129112)], "lon double, lat double")
    assert df.select(geohash(F.col("lon"), F.col("lat"))).first()[0] == "ws0e96s8"


def test_geohash_matches_bisection(spark):
    _, cell = standin_resolver()
    points = [(73.0 + i * 0.6180339, 3.0 + (i * 0.41421356) % 51) for i in range(300)]
    points += [(90.0, 45.0), (135.0, 54.0), (73.0, 3.0), (112.5, 22.5)]
    df = spark.createDataFrame(points, "lon double, lat double")
    got = df.select("lon", "lat", geohash(F.col("lon"), F.col("lat")).alias("g")).collect()
    for r in got:
        assert r["g"] == cell(r["lon"], r["lat"])


def test_components_hand_worked(spark):
    # A ring, a path that joins it by its largest node, a pair, and a lone vertex.
    pairs = [(70, 71), (71, 72), (72, 73), (73, 70), (73, 30), (30, 45), (8, 900), (8, 8)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i, f"n{i}", i) for i in (45, 70, 71, 73, 500, 900)],
                                  "id bigint, name string, age int")
    labels = graph.connected_components(edges, nodes.select("id"))
    got = {r["id"]: r["component"] for r in labels.collect()}
    assert got == {**dict.fromkeys((30, 45, 70, 71, 72, 73), 30), 8: 8, 900: 8, 500: 500}
    members = {r["component"]: [m["id"] for m in r["members"]]
               for r in graph.component_members(nodes, labels).collect()}
    assert members == {30: [45, 70, 71, 73], 8: [900], 500: [500]}


def _union_find(n_nodes, pairs):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n_nodes):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    import random

    rng = random.Random(seed)
    n = 300
    pairs = [(i, i + 1) for i in range(0, 120)]            # a long chain
    pairs += [(200, j) for j in range(201, 230)]            # a star
    pairs += [(rng.randrange(230, n), rng.randrange(230, n)) for _ in range(60)]
    pairs += [(5, 5), (7, 6), (6, 7)]                       # self-loop and repeats
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id bigint")
    got = {r["id"]: r["component"] for r in graph.connected_components(edges, vertices).collect()}
    assert got == _union_find(n, pairs)


def test_components_round_limit(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(64)], "src bigint, dst bigint")
    with pytest.raises(graph.ComponentsDidNotConverge):
        graph.connected_components(edges, max_rounds=1)


def test_unified_profiles_keep_distinct_strings_apart(spark):
    df = event_rows(spark, [{"imei": "Aa"}, {"imei": "BB"}])
    stop = spark.createDataFrame([], "word string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    comps = graph.identity_components(df)
    prof = profiles.unified_profiles(df, comps, stop, cache)
    assert prof.select("component").distinct().count() == 2
    assert prof.where("tag = 'IM: Aa'").first()["weight"] == 0


def test_area_cache_refresh(spark, workdir):
    resolver, cell = standin_resolver()
    calls = []

    points = [(113.264385, 23.129112), (100.5, 30.25), (120.0, 50.0), (80.0, 10.0), (60.0, 10.0)]
    df = event_rows(spark, [{"long": str(lon), "lat": str(lat)} for lon, lat in points]
                    + [{"long": " 113.264385", "lat": "23.129112 "}, {"long": "null", "lat": "1"}])
    cells = geo.event_geo_cells(df)
    assert cells.count() == 5
    known = cell(113.264385, 23.129112)
    lost = cell(100.5, 30.25)
    cache = spark.createDataFrame([(known, "x,y,,z"), (lost, None), ("zzzzzzzz", "")],
                                  "geohash string, areas string")

    def counting(lon, lat):
        calls.append((lon, lat))
        return resolver(lon, lat)

    refreshed = {r["geohash"]: r["areas"] for r in
                 geo.refresh_area_cache(cells, cache, counting, workdir + "/cache").collect()}
    assert refreshed[known] == ["x", "y", "z"]
    assert refreshed["zzzzzzzz"] == []
    assert len(refreshed) == 5
    for g in (lost, cell(120.0, 50.0), cell(80.0, 10.0)):
        expected = None if g.endswith("z") else ([g + "-a", g + "-b"] if g[-1].isdigit() else [])
        assert refreshed[g] == expected


def test_keyword_stop_words_are_exact(spark):
    df = event_rows(spark, [{"keywords": "abc|ABC|abc |xyz"}])
    stop = dictionaries.stop_word_set(spark.createDataFrame([("abc",), ("abc",), (" xyz",)], "word string"))
    got = sorted(r["tag"] for r in profiles.event_tags(df, ["keyword"], stop=stop).collect())
    assert got == ["KABC", "Kabc ", "Kxyz"]


def test_tag_candidates_rejects_unknown():
    with pytest.raises(ValueError):
        tags.tag_candidates(["nope"])


def test_refresh_calls_the_geocoder_only_for_missing_or_failed_cells(spark, workdir):
    resolver, cell = standin_resolver()
    calls = spark.sparkContext.accumulator(0)

    def counting(lon, lat):
        calls.add(1)
        return resolver(lon, lat)

    # Made-up event coordinates; the first two share a cell.
    points = [(113.264385, 23.129112), (113.264386, 23.129113), (100.5, 30.25), (120.0, 50.0),
              (80.0, 10.0), (90.0, 45.0), (101.0, 21.0), (100.0195, 30.0105)]
    df = event_rows(spark, [{"long": str(lon), "lat": str(lat)} for lon, lat in points])
    cells = geo.event_geo_cells(df)
    known = cell(113.264385, 23.129112)
    assert cell(100.0195, 30.0105).endswith("z")  # a cell the stand-in fails to resolve
    cache = spark.createDataFrame([(known, "x")], "geohash string, areas string")
    first = geo.refresh_area_cache(cells, cache, counting, workdir + "/run1")
    visited = cells.select("geohash").distinct().count()
    assert calls.value == visited - 1
    failed = first.where("areas IS NULL").count()
    assert failed >= 1
    before = calls.value
    geo.refresh_area_cache(cells, first, counting, workdir + "/run2")
    assert calls.value - before == failed


def test_resolver_errors_are_recorded_as_failures_after_one_call(spark):
    # A made-up geocoder that fails on its first call for every point.
    seen = spark.sparkContext.accumulator(0)

    def flaky_factory():
        state = {}

        def flaky(lon, lat):
            seen.add(1)
            state[(lon, lat)] = state.get((lon, lat), 0) + 1
            if state[(lon, lat)] == 1:
                raise OSError("temporarily unavailable")
            return '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": [{"name": "n"}]}}}'
        return flaky

    points = spark.createDataFrame([(120.0, 30.0), (90.0, 30.0)], "lon double, lat double")
    rows = {r["lon"]: r["body"] for r in
            geo.resolve_points(points, flaky_factory()).collect()}
    assert rows == {120.0: None, 90.0: None}
    assert seen.value == 2


def test_area_store_refresh_rewrites_only_touched_prefixes(spark, workdir):
    from adlens.sources.store import KeyedStore

    resolver, cell = standin_resolver()
    # Made-up coordinates in two far-apart regions.
    points = [(113.264385, 23.129112), (100.5, 30.25), (120.0, 50.0)]
    df = event_rows(spark, [{"long": str(lon), "lat": str(lat)} for lon, lat in points])
    cells = geo.event_geo_cells(df)
    seed = spark.createDataFrame([(cell(113.264385, 23.129112), "x"), ("s0000000", "")],
                                 "geohash string, areas string")
    store = KeyedStore(spark, f"{workdir}/areas", ["geohash"], partition_by="geohash",
                       partition_prefix=2)
    got = {r["geohash"]: r["areas"] for r in
           geo.refresh_area_store(cells, store, resolver, seed=seed).collect()}
    expected = {r["geohash"]: r["areas"] for r in
                geo.refresh_area_cache(cells, seed, resolver, f"{workdir}/plain").collect()}
    assert got == expected
    before = store.partitions()
    geo.refresh_area_store(cells, store, resolver)
    after = store.partitions()
    untouched_prefix = [p for p in before if before[p] == after.get(p)]
    assert untouched_prefix, "partitions without missing cells are kept as they are"
