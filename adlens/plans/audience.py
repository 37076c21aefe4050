"""Named queries for advertisers' audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import audience, bidding, clicks, erasure, profiles, segments
from adlens.plans import tables
from adlens.session import saved, scratch_path


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad click with the latest impression that led to it."""
    return audience.click_attribution(tables.events(spark, base_dir))


def impression_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users saw each advertiser's ads how often."""
    return audience.impression_frequency(tables.events(spark, base_dir))


def lasting_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's stored days merged into one profile with recency."""
    return audience.lasting_profiles(tables.table(spark, base_dir, "profile_store"))


def lookalike_audience(spark: SparkSession, base_dir: str, advertiser: int) -> DataFrame:
    """Users scored by likeness to those who clicked an advertiser's ads."""
    events = tables.events(spark, base_dir)
    # Several steps read the profiles, so they are computed once and stored.
    path = scratch_path(spark, "audience-profiles")
    profiles.user_profiles(events, tables.apps(spark, base_dir), tables.stop_words(spark, base_dir)).write.parquet(path)
    return audience.lookalike_audience(events, spark.read.parquet(path), advertiser)


def advertiser_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users each pair of advertisers shares."""
    return audience.advertiser_overlap(tables.events(spark, base_dir))


def click_bursts(spark: SparkSession, base_dir: str, seconds: int = 60, limit: int = 5) -> DataFrame:
    """Clicks that came from one address in improbably quick succession."""
    return audience.click_bursts(tables.events(spark, base_dir), seconds, limit)


def bid_landscape(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the chance of winning an auction rises with the bid price, per ad platform."""
    return bidding.bid_landscape(tables.events(spark, base_dir))


def click_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each impression of the newest day is to be clicked."""
    return clicks.click_probability(tables.events(spark, base_dir), scratch_path(spark, "click-model"))


def audience_segments(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """All users divided into segments by what their profiles have in common."""
    users = profiles.user_profiles(tables.events(spark, base_dir), tables.apps(spark, base_dir),
                                   tables.stop_words(spark, base_dir))
    return segments.audience_segments(saved(users, "segment-profiles"), k, scratch_path(spark, "segments"))


def erase_people(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """The stored profiles that remain after deletion requests."""
    return erasure.erase_people(tables.table(spark, base_dir, "ad_events"), tables.table(spark, base_dir, "profile_store"),
                                requests, scratch_path(spark, "erasure"))
