"""Named streaming queries over a warehouse folder.

Each runs its stream until the files present have been processed, then
returns the table it maintains. The checkpoint and tables live under a new
folder in the shared checkpoint folder unless ``work`` is given; pointing
``work`` at the same folder again resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import stores, tables
from adlens.plans.profiles import cached_areas
from adlens.session import scratch_path, table_path
from adlens.streaming import events as st

EVENT_FILES = "ad_events.parquet"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's event table, stored either as one file or as a folder of files."""
    path = table_path(base_dir, "ad_events")
    if "://" not in path and os.path.isfile(path):
        return st.event_stream(spark, base_dir, EVENT_FILES)
    return st.event_stream(spark, path)


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return (work or scratch_path(spark, name)).rstrip("/")


def stream_location_report(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Running province and city funnel totals over the event stream."""
    root = _work(spark, work, "stream-location")
    events = _events(spark, base_dir)
    return st.location_totals(spark, events, f"{root}/table", f"{root}/_checkpoint")


def stream_hourly_funnel(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Hourly event-time funnel; late rows count in their own hour."""
    root = _work(spark, work, "stream-hourly")
    events = _events(spark, base_dir)
    return st.hourly_funnel(spark, events, f"{root}/table", f"{root}/_checkpoint")


def stream_hourly_funnel_watermarked(spark: SparkSession, base_dir: str, work: str | None = None,
                                     lateness: str = "2 hours") -> DataFrame:
    """Hourly event-time funnel, each hour final once the watermark passes it."""
    root = _work(spark, work, "stream-hourly-final")
    events = _events(spark, base_dir)
    return st.hourly_funnel(spark, events, f"{root}/table", f"{root}/_checkpoint",
                            lateness=lateness)


def stream_daily_profile_upsert(spark: SparkSession, base_dir: str,
                                work: str | None = None) -> DataFrame:
    """Stream events into the daily profile store, seeded from the folder's profile table."""
    root = _work(spark, work, "stream-profiles")
    store = stores.open_profile_store(spark, base_dir, f"{root}/store")
    events = _events(spark, base_dir)
    return st.daily_profile_stream(spark, events, tables.stop_words(spark, base_dir),
                                   cached_areas(spark, base_dir), store,
                                   f"{root}/sums", f"{root}/_checkpoint")


def live_frequency_caps(spark: SparkSession, base_dir: str, cap: int = 3, work: str | None = None) -> DataFrame:
    """Users who have reached an advertiser's daily cap of impressions, kept current as events stream in."""
    root = _work(spark, work, "stream-caps")
    return st.frequency_caps(spark, _events(spark, base_dir), cap, f"{root}/store", f"{root}/_checkpoint")
