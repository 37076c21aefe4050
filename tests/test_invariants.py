"""Invariants: results do not depend on partitioning, and the profile jobs agree on totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.plans import graphs, profiles, reports
from tests.compare import normalized

QUERIES = [reports.location_report, reports.all_dimension_reports, profiles.user_profiles,
           graphs.identity_components, reports.user_report]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, query):
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(normalized(tuple(r) for r in query(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]


def test_unified_and_daily_profiles_have_equal_total_weight(spark, sf001):
    daily = profiles.daily_profiles(spark, sf001, "2026-03-05").agg(F.sum("weight")).first()[0]
    unified = graphs.unified_profiles(spark, sf001).agg(F.sum("weight")).first()[0]
    assert daily == unified


def test_region_counts_cover_every_event(spark, sf001):
    counts = reports.region_counts(spark, sf001).agg(F.sum("ct")).first()[0]
    assert counts == spark.read.parquet(f"{sf001}/ad_events.parquet").count()
