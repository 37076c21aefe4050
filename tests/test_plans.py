"""Physical plans: no Python in the batch queries, checked broadcasts, pruned scans."""

from __future__ import annotations

import pytest

from adlens.operators.audience import lookalike_audience
from adlens.operators.graph import connected_components, identity_hubs
from adlens.operators.segments import nearest
from adlens.operators.tags import resolve_tags
from adlens.plans.registry import QUERIES
from tests.helpers import event_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
NOT_BATCH = {"daily_profile_upsert", "publish_app_dict", "publish_app_dict_hash",
             "stream_location_report", "stream_hourly_funnel", "stream_hourly_funnel_watermarked",
             "stream_daily_profile_upsert", "live_frequency_caps", "identity_hubs", "identity_components", "component_sizes",
             "unified_profiles", "unified_profiles_preview", "person_components",
             "person_component_members"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - NOT_BATCH))
def test_no_python_in_batch_queries(spark, sf0001, name):
    plan = _plan(QUERIES[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", sorted(set(QUERIES) - NOT_BATCH))
def test_no_cross_joins(spark, sf0001, name):
    plan = _plan(QUERIES[name](spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_dictionary_and_stop_words_are_broadcast(spark, sf0001):
    plan = _plan(QUERIES["user_profiles"](spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan



def test_list_tags_are_shuffled_once(spark, sf0001):
    assert _plan(QUERIES["id_set_profiles"](spark, sf0001)).count("hashpartitioning(user_ids") == 1


def test_user_tags_are_shuffled_once(spark, sf0001):
    assert _plan(QUERIES["user_profiles"](spark, sf0001)).count("hashpartitioning(user_id") == 1


def test_unified_tags_are_shuffled_once(spark, sf0001):
    plan = _plan(QUERIES["unified_profiles"](spark, sf0001))
    assert plan.count("hashpartitioning(component") == 1 and "hashpartitioning(first_id" not in plan


def test_centres_go_to_the_profiles(spark):
    scaled = spark.createDataFrame([("u", "a", 1.0), ("v", "b", 1.0)], "user_id string, tag string, weight double")
    centres = spark.createDataFrame([(0, "a", 1.0), (1, "b", 1.0)], "segment int, tag string, centre double")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = nearest(scaled, centres)
        assert {r.user_id: r.segment for r in found.collect()} == {"u": 0, "v": 1}
        assert "SortMergeJoin" not in _plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_profiles_stay_in_place_while_lookalikes_are_scored(spark):
    events = event_rows(spark, [{"requestmode": 3, "iseffective": 1, "advertisersid": 7, "imei": "a"}])
    profiles = spark.createDataFrame([("IM: a", "x", 1), ("u", "x", 2), ("v", "y", 2)], "user_id string, tag string, weight bigint")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookalike_audience(events, profiles, 7)
        assert {r.user_id: r.score for r in found.collect()} == {"u": 1.0, "v": 0.0}
        assert "SortMergeJoin" not in _plan(found) and "hashpartitioning(tag" not in _plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_identifier_lists_are_not_shuffled(spark, monkeypatch):
    links = []

    def components(edges):
        links.append(edges)
        return connected_components(edges)

    monkeypatch.setattr("adlens.operators.graph.connected_components", components)
    events = event_rows(spark, [{"imei": f"i{n}", "mac": "shared", "idfa": f"f{n}"} for n in range(5)])
    found = {r.id: (r.hub, r.person) for r in identity_hubs(events, 4).collect()}
    assert found["MC: shared"] == (True, None) and found["IM: i3"] == (False, "ID: f3")
    assert "hashpartitioning(ids" not in _plan(links[0])


def test_hot_tags_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(60_000).repartition(8).selectExpr(
            "cast(id as string) as user_id", "'keyword' as kind", "if(id % 10 < 9, 'Khot', concat('K', id)) as tag", "1 as weight")
        stop = spark.createDataFrame([("cold",)], "word string")
        apps = spark.createDataFrame([("1", "one")], "appid string, appname string")
        areas = spark.createDataFrame([("w", ["a"])], "geohash string, areas array<string>")
        found = resolve_tags(rows, ["user_id"], apps=apps, stop=stop, areas=areas)
        assert len(found.collect()) == 60_000
        assert "skew=true" in _plan(found)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_report_scan_reads_only_needed_columns(spark, sf0001):
    df = QUERIES["region_counts"](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<provincename:string,cityname:string>" in plan


def test_one_pass_report_scans_events_once(spark, sf0001):
    plan = _plan(QUERIES["all_dimension_reports"](spark, sf0001))
    assert plan.count("ad_events.parquet") == 1
    assert "Expand" in plan
