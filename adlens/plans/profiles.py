"""Named queries for identifiers, event tags and audience profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo, identity, profiles
from adlens.operators.tags import PROFILE_TAGGERS
from adlens.plans import tables


def run_day() -> str:
    """Today's date in UTC, the default label of a daily run."""
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def cached_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder's business-area cache as ``(geohash, areas array)``."""
    return geo.area_lists(tables.table(spark, base_dir, "area_cache"))


def identified_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with at least one identifier, and how many they carry."""
    return identity.identified_events(tables.events(spark, base_dir))


def primary_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each identified event's primary user ID."""
    return identity.primary_ids(tables.events(spark, base_dir))


def all_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each identified event's full, ordered identifier list."""
    return identity.all_id_lists(tables.events(spark, base_dir))


def raw_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's raw identifier in the per-user report's order."""
    return identity.raw_ids(tables.events(spark, base_dir))


def events_with_app_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's app: logged name, else dictionary name of its app ID, else the ID."""
    ev = tables.events(spark, base_dir)
    return profiles.events_with_app_name(ev, tables.apps(spark, base_dir))


def _tagged(spark: SparkSession, base_dir: str, tagger: str, **lookups) -> DataFrame:
    return profiles.event_tags(tables.events(spark, base_dir), [tagger], **lookups)


def ad_slot_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot type code and slot name tags of each event."""
    return _tagged(spark, base_dir, "slot")


def app_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """App name tag of each event, with dictionary fallback."""
    return _tagged(spark, base_dir, "app", apps=tables.apps(spark, base_dir))


def channel_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad platform provider tag of each event."""
    return _tagged(spark, base_dir, "channel")


def device_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating system, network and carrier tags of each event."""
    return _tagged(spark, base_dir, "device")


def keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tags of each event, stop words removed."""
    return _tagged(spark, base_dir, "keyword", stop=tables.stop_words(spark, base_dir))


def region_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province and city tags of each event."""
    return _tagged(spark, base_dir, "region")


def area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached business-area tags of each located event."""
    return _tagged(spark, base_dir, "area", areas=cached_areas(spark, base_dir))


def all_event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile tagger set run on every identified event."""
    ev = identity.with_primary_id(tables.events(spark, base_dir))
    return profiles.event_tags(ev, PROFILE_TAGGERS, keys=["sessionid", "user_id"],
                               apps=tables.apps(spark, base_dir),
                               stop=tables.stop_words(spark, base_dir))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag weights per primary user ID over all events."""
    return profiles.user_profiles(tables.events(spark, base_dir), tables.apps(spark, base_dir),
                                  tables.stop_words(spark, base_dir))


def user_profile_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's profile as one map from tag to weight."""
    return profiles.user_profile_maps(user_profiles(spark, base_dir))


def daily_profiles(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Per-user slot, device, keyword, region and area tags, labelled with the run's day."""
    return profiles.daily_profiles(tables.events(spark, base_dir),
                                   tables.stop_words(spark, base_dir),
                                   cached_areas(spark, base_dir), day or run_day())


def id_set_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag weights per exact identifier list."""
    return profiles.id_set_profiles(tables.events(spark, base_dir), tables.apps(spark, base_dir),
                                    tables.stop_words(spark, base_dir), cached_areas(spark, base_dir))


def id_set_area_profiles(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Daily tag weights per exact identifier list, with area tags and no app tags."""
    return profiles.id_set_area_profiles(tables.events(spark, base_dir),
                                         tables.stop_words(spark, base_dir),
                                         cached_areas(spark, base_dir), day or run_day())


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located events of the folder with their geohash cells."""
    return geo.event_geo_cells(tables.events(spark, base_dir))


def event_geo_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geohash cell of each event inside the coordinate box."""
    return cells(spark, base_dir)


def cells_with_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached business areas of every visited cell."""
    return geo.cells_with_areas(cells(spark, base_dir),
                                tables.table(spark, base_dir, "area_cache"))


def area_cache_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visited cells that still need a geocoder lookup."""
    return geo.area_cache_misses(cells(spark, base_dir),
                                 tables.table(spark, base_dir, "area_cache"))
