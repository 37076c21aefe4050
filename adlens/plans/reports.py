"""Named report queries over a warehouse folder.

Each function takes a session and the folder and returns the report as a
DataFrame; the ``adlens.jobs`` entry points add printing and writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_id
from adlens.operators import funnel as fn
from adlens.plans import tables
from adlens.sources.events import restore_sentinels


def convert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw text log typed into the 85-column event table, as the ingest job writes it."""
    return tables.raw_log(spark, base_dir)


def load_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed event table as every job reads it: text and number sentinels restored."""
    return restore_sentinels(tables.table(spark, base_dir, "ad_events"), every_column=True)


def location_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel report by province and city."""
    return fn.location_report(tables.events(spark, base_dir))


def channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel report by ad platform provider."""
    return fn.channel_report(tables.events(spark, base_dir))


def device_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel report by device type, labelled phone, tablet or other."""
    return fn.device_report(tables.events(spark, base_dir))


def network_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel report by network connection name."""
    return fn.network_report(tables.events(spark, base_dir))


def carrier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel report by carrier name."""
    return fn.carrier_report(tables.events(spark, base_dir))


def os_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel report by operating system code."""
    return fn.os_report(tables.events(spark, base_dir))


def media_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel report by app name, logged or from the trimmed app dictionary."""
    return fn.media_report(tables.events(spark, base_dir), tables.apps_trimmed(spark, base_dir))


def all_dimension_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven dimension reports from one pass over the events."""
    return fn.all_dimension_reports(tables.events(spark, base_dir),
                                    tables.apps_trimmed(spark, base_dir))


def user_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per raw device identifier, from the raw text log, under the sql rules."""
    return fn.user_report(tables.raw_log(spark, base_dir))


def funnel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand totals under both rule sets."""
    return fn.funnel_totals(tables.events(spark, base_dir))


def event_funnel_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-event measures under both rule sets."""
    return fn.event_funnel_measures(tables.events(spark, base_dir))


def daily_location_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel by event day, province and city."""
    return fn.daily_location_report(tables.events(spark, base_dir))


def region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per province and city of the typed table."""
    return fn.region_counts(tables.events(spark, base_dir))


def raw_region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed raw-log rows per province and city (the ingest job's report)."""
    return fn.region_counts(tables.raw_log(spark, base_dir))


def top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 province and city pairs with the most events."""
    return fn.top_regions(fn.region_counts(tables.events(spark, base_dir)))


def _identified(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = tables.events(spark, base_dir)
    return ev.withColumn("user_id", primary_id()).where(F.col("user_id").isNotNull())


def location_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and estimated distinct users per province and city."""
    return fn.reach_by_location(_identified(spark, base_dir))


def media_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and estimated distinct users per app."""
    return fn.reach_by_media(_identified(spark, base_dir), tables.apps_trimmed(spark, base_dir))
