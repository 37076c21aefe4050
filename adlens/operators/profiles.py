"""Audience profiles: tag weights summed per user, per ID list or per day.

Every profile job explodes the tag candidates of each event, looks keywords,
apps and area cells up in tables that usually go to every task, and sums once
per (key, tag). Each task sums its own rows before they travel, and the grouping
on (key, tag) spreads even a giant key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_blank
from adlens.operators.identity import with_all_ids, with_primary_id
from adlens.operators.tags import (
    DAILY_TAGGERS, ID_SET_TAGGERS, PROFILE_TAGGERS, explode_candidates, explode_tags, resolve_tags, with_tag_candidates,
)


def keyed_tag_weights(df: DataFrame, keys: list[str], taggers: list[str],
                      apps: DataFrame | None = None, stop: DataFrame | None = None,
                      areas: DataFrame | None = None) -> DataFrame:
    """``(keys..., tag, weight bigint)`` summed over the events of each key."""
    resolved = resolve_tags(explode_tags(df, keys, taggers), keys, apps=apps, stop=stop, areas=areas)
    return resolved.groupBy(*keys, "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def event_tags(df: DataFrame, taggers: list[str], keys: list[str] | None = None,
               apps: DataFrame | None = None, stop: DataFrame | None = None,
               areas: DataFrame | None = None) -> DataFrame:
    """One row per tag of each event, weight 1, duplicates and repeats kept."""
    keys = keys or ["sessionid"]
    rows = explode_tags(df, keys, taggers)
    return (resolve_tags(rows, keys, apps=apps, stop=stop, areas=areas)
            .select(*keys, "tag", F.col("weight").cast("int")))


def user_profiles(df: DataFrame, apps: DataFrame, stop: DataFrame) -> DataFrame:
    """Tag weights per primary user ID, with slot, app, channel, device, keyword and region tags."""
    return keyed_tag_weights(with_primary_id(df), ["user_id"], PROFILE_TAGGERS,
                             apps=apps, stop=stop)


def user_profile_maps(profiles: DataFrame) -> DataFrame:
    """Each user's profile as one ``map<tag, weight>`` and its size.

    Profiles already hold one row per (user, tag), so the map has no
    duplicate keys; a user's map is as large as their distinct tags.
    """
    return (profiles.groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
            .select("user_id", "tags", F.size("tags").alias("n_tags")))


def daily_profiles(df: DataFrame, stop: DataFrame, areas: DataFrame, day: str) -> DataFrame:
    """Per-user slot, device, keyword, region and area tag weights, labelled with ``day``.

    ``day`` names the run; it filters nothing.
    """
    prof = keyed_tag_weights(with_primary_id(df), ["user_id"], DAILY_TAGGERS,
                             stop=stop, areas=areas)
    return prof.select(F.lit(day).alias("day"), "user_id", "tag", "weight")


def id_set_profiles(df: DataFrame, apps: DataFrame, stop: DataFrame,
                    areas: DataFrame) -> DataFrame:
    """Tag weights per exact ordered identifier list; overlapping lists stay apart."""
    return keyed_tag_weights(with_all_ids(df), ["user_ids"], ID_SET_TAGGERS,
                             apps=apps, stop=stop, areas=areas)


def id_set_area_profiles(df: DataFrame, stop: DataFrame, areas: DataFrame, day: str) -> DataFrame:
    """Daily per-ID-list weights of slot, device, keyword, region and area tags."""
    prof = keyed_tag_weights(with_all_ids(df), ["user_ids"], DAILY_TAGGERS,
                             stop=stop, areas=areas)
    return prof.select(F.lit(day).alias("day"), "user_ids", "tag", "weight")


def events_with_app_name(df: DataFrame, apps: DataFrame) -> DataFrame:
    """``(sessionid, appid, app)``: logged name if non-blank, else the dictionary
    name of a non-blank app ID, else the app ID itself; NULL when both are blank.

    Only events that need the dictionary are joined with it, by their app ID;
    the others have no key that a join could bring together in one task.
    """
    logged = non_blank(F.col("appname"))
    events = df.select("sessionid", "appid", "appname")
    names = apps.select(F.col("appid").alias("_lookup"), F.col("appname").alias("_dict_name"))
    needs_name = ~F.coalesce(logged, F.lit(False)) & F.coalesce(non_blank(F.col("appid")), F.lit(False))
    looked_up = (events.where(needs_name).join(names, F.col("appid") == F.col("_lookup"), "left")
                 .select("sessionid", "appid", F.coalesce("_dict_name", "appid").alias("app")))
    return (events.where(~needs_name).select("sessionid", "appid", F.when(logged, F.col("appname")).alias("app"))
            .unionByName(looked_up))


def unified_profiles(df: DataFrame, components: DataFrame, stop: DataFrame,
                     areas: DataFrame) -> DataFrame:
    """Tag weights per identity component.

    Each identified event's slot, device, keyword, region and area tags count
    once, for the component of its first identifier; each identifier of the
    component also counts as a tag of weight 0. ``components`` labels all
    identifiers of the events. An event meets its label as one row that holds
    all its tags, and the tags are summed once, per component.
    """
    events = with_tag_candidates(with_all_ids(df), [F.col("user_ids")[0].alias("id")], DAILY_TAGGERS)
    tags = resolve_tags(explode_candidates(events.join(components, "id"), ["component"]), ["component"],
                        stop=stop, areas=areas)
    identifiers = components.select("component", F.col("id").alias("tag"), F.lit(0).alias("weight"))
    return (tags.unionByName(identifiers).groupBy("component", "tag")
            .agg(F.sum("weight").cast("bigint").alias("weight")))
