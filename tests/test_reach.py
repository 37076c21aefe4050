"""Reach estimates stay within 5% of the exact distinct-user counts in every group."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators.identity import with_primary_id
from adlens.plans import tables
from adlens.plans.registry import QUERIES


def _within(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    for key, (events, reach) in estimates.items():
        true_events, true_reach = exact[key]
        assert events == true_events
        assert abs(reach - true_reach) <= 0.05 * true_reach, (key, reach, true_reach)


def test_location_reach(spark, sf001):
    got = {(r["provincename"], r["cityname"]): (r["events"], r["reach"])
           for r in QUERIES["location_reach_approx"](spark, sf001).collect()}
    ids = with_primary_id(tables.events(spark, sf001))
    exact = {(r[0], r[1]): (r[2], r[3]) for r in ids.groupBy("provincename", "cityname").agg(
        F.count(F.lit(1)), F.countDistinct("user_id")).collect()}
    _within(got, exact)


def test_media_reach(spark, sf001):
    got = {r["app"]: (r["events"], r["reach"])
           for r in QUERIES["media_reach_approx"](spark, sf001).collect()}
    ids = with_primary_id(tables.events(spark, sf001))
    names = tables.apps_trimmed(spark, sf001).select(F.col("appid").alias("_id"),
                                                     F.col("appname").alias("_name"))
    named = ids.join(names, (F.col("appname") == "") & (F.col("appid") == F.col("_id")), "left")
    app = F.when(F.col("appname") != "", F.col("appname")).otherwise(F.coalesce("_name", F.lit("其他")))
    exact = {r[0]: (r[1], r[2]) for r in named.groupBy(app.alias("app")).agg(
        F.count(F.lit(1)), F.countDistinct("user_id")).collect()}
    _within(got, exact)
