"""The catalog of named queries, for the command-line runner and the tests.

Every entry takes (spark, folder) where the folder holds one Parquet table per
name. Queries that need a geocoder are not listed: they take a resolver (see
:mod:`adlens.plans.enrich`). Daily queries label the run with today's date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import audience, graphs, playlists, profiles, reports, stores, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # funnel reports
    "convert_log": reports.convert_log,
    "load_events": reports.load_events,
    "location_report": reports.location_report,
    "channel_report": reports.channel_report,
    "device_report": reports.device_report,
    "network_report": reports.network_report,
    "carrier_report": reports.carrier_report,
    "os_report": reports.os_report,
    "media_report": reports.media_report,
    "all_dimension_reports": reports.all_dimension_reports,
    "user_report": reports.user_report,
    "funnel_totals": reports.funnel_totals,
    "event_funnel_measures": reports.event_funnel_measures,
    "daily_location_report": reports.daily_location_report,
    "region_counts": reports.region_counts,
    "raw_region_counts": reports.raw_region_counts,
    "top_regions": reports.top_regions,
    "location_reach_approx": reports.location_reach_approx,
    "media_reach_approx": reports.media_reach_approx,
    # identifiers, tags and profiles
    "identified_events": profiles.identified_events,
    "primary_ids": profiles.primary_ids,
    "all_ids": profiles.all_ids,
    "raw_ids": profiles.raw_ids,
    "events_with_app_name": profiles.events_with_app_name,
    "ad_slot_tags": profiles.ad_slot_tags,
    "app_tags": profiles.app_tags,
    "channel_tags": profiles.channel_tags,
    "device_tags": profiles.device_tags,
    "keyword_tags": profiles.keyword_tags,
    "region_tags": profiles.region_tags,
    "area_tags": profiles.area_tags,
    "all_event_tags": profiles.all_event_tags,
    "user_profiles": profiles.user_profiles,
    "user_profile_maps": profiles.user_profile_maps,
    "daily_profiles": profiles.daily_profiles,
    "id_set_profiles": profiles.id_set_profiles,
    "id_set_area_profiles": profiles.id_set_area_profiles,
    # advertisers' audiences
    "click_attribution": audience.click_attribution,
    "impression_frequency": audience.impression_frequency,
    "lasting_profiles": audience.lasting_profiles,
    "advertiser_overlap": audience.advertiser_overlap,
    "click_bursts": audience.click_bursts,
    "bid_landscape": audience.bid_landscape,
    "click_probability": audience.click_probability,
    "audience_segments": audience.audience_segments,
    # location cells
    "event_geo_cells": profiles.event_geo_cells,
    "cells_with_areas": profiles.cells_with_areas,
    "area_cache_misses": profiles.area_cache_misses,
    # graphs
    "identity_edges": graphs.identity_edges,
    "identity_components": graphs.identity_components,
    "identity_hubs": graphs.identity_hubs,
    "component_sizes": graphs.component_sizes,
    "unified_profiles": graphs.unified_profiles,
    "unified_profiles_preview": graphs.unified_profiles_preview,
    "person_components": graphs.person_components,
    "person_component_members": graphs.person_component_members,
    # stores and relational sources
    "publish_app_dict": stores.publish_app_dict,
    "publish_app_dict_hash": stores.publish_app_dict_hash,
    "daily_profile_upsert": stores.daily_profile_upsert,
    "playlist_song_details": playlists.playlist_song_details,
    "songs_per_author": playlists.songs_per_author,
    "top_song_authors": playlists.top_song_authors,
    # streams
    "stream_location_report": streams.stream_location_report,
    "stream_hourly_funnel": streams.stream_hourly_funnel,
    "stream_hourly_funnel_watermarked": streams.stream_hourly_funnel_watermarked,
    "stream_daily_profile_upsert": streams.stream_daily_profile_upsert,
    "live_frequency_caps": streams.live_frequency_caps,
}
