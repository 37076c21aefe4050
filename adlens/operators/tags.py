"""Event taggers: each event yields weighted text tags describing it.

A tagger is a Column expression producing, per event, an array of
``struct(kind, tag)``. Most tags are final as generated (``kind = 'plain'``).
Three kinds still need a lookup, done as joins after exploding:

* ``keyword``: ``K<item>`` tags, dropped when the item is a stop word;
* ``app``: the app ID of an event without a logged name, named from the app
  dictionary (``APP<name>``, or ``APP<appid>`` when the dictionary lacks it);
* ``cell``: the event's geohash cell, replaced by one tag per business area
  cached for the cell.

Taggers available: ``slot``, ``app``, ``channel``, ``device``, ``keyword``,
``region`` and ``area``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.arrays import explode_rows
from adlens.functions.geo import with_geohash
from adlens.functions.labels import (
    CARRIER_CODES, CARRIER_TAG_STEM, NETWORK_CODES, NETWORK_TAG_STEM, OS_TAG_STEM,
)
from adlens.functions.text import non_blank, parse_double

TAG_TYPE = "array<struct<kind:string,tag:string>>"

PROFILE_TAGGERS = ["slot", "app", "channel", "device", "keyword", "region"]
DAILY_TAGGERS = ["slot", "device", "keyword", "region", "area"]
ID_SET_TAGGERS = ["slot", "app", "device", "keyword", "region", "area"]


def _tag(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("tag"))


def _tags(*items: Column) -> Column:
    """Array of the non-NULL tag structs among ``items``."""
    return F.filter(F.array(*items), lambda t: t["tag"].isNotNull()).cast(TAG_TYPE)


def slot_tags() -> Column:
    """``LC`` + positive slot type, zero-padded to two digits; ``LN`` + non-blank slot name."""
    code = F.when(F.col("adspacetype") > 0, F.format_string("LC%02d", F.col("adspacetype")))
    name = F.when(non_blank(F.col("adspacetypename")),
                  F.concat(F.lit("LN"), F.col("adspacetypename")))
    return _tags(_tag("plain", code), _tag("plain", name))


def channel_tags() -> Column:
    """``CN`` + the ad platform provider, always."""
    return _tags(_tag("plain", F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))))


def _coded(col: Column, codes: dict, default: int) -> Column:
    expr = None
    for value, code in codes.items():
        expr = F.when(col == value, F.lit(code)) if expr is None else expr.when(col == value, code)
    return expr.otherwise(F.lit(default))


def device_tags() -> Column:
    """Operating system, network and carrier codes: exactly three tags."""
    os_digit = F.when(F.col("client").isin(1, 2, 3), F.col("client")).otherwise(F.lit(4))
    return _tags(
        _tag("plain", F.concat(F.lit(OS_TAG_STEM), os_digit.cast("string"))),
        _tag("plain", F.concat(F.lit(NETWORK_TAG_STEM),
                               _coded(F.col("networkmannername"), NETWORK_CODES, 5)
                               .cast("string"))),
        _tag("plain", F.concat(F.lit(CARRIER_TAG_STEM),
                               _coded(F.col("ispname"), CARRIER_CODES, 4).cast("string"))),
    )


def region_tags() -> Column:
    """``ZP`` + non-blank province and ``ZC`` + non-blank city, verbatim."""
    return _tags(
        _tag("plain", F.when(non_blank(F.col("provincename")),
                             F.concat(F.lit("ZP"), F.col("provincename")))),
        _tag("plain", F.when(non_blank(F.col("cityname")),
                             F.concat(F.lit("ZC"), F.col("cityname")))),
    )


def keyword_candidates() -> Column:
    """``K`` + each pipe-separated keyword of 3 to 8 characters, repeats kept.

    Items are untrimmed; length counts Unicode code points. Stop words are
    removed later by a join.
    """
    items = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)
    sized = F.filter(items, lambda w: F.length(w).between(3, 8))
    return F.transform(sized, lambda w: _tag("keyword", F.concat(F.lit("K"), w))).cast(TAG_TYPE)


def app_candidates() -> Column:
    """``APP`` + the non-blank logged name, else an ``app`` lookup of a non-blank app ID."""
    return _tags(
        F.when(non_blank(F.col("appname")),
               _tag("plain", F.concat(F.lit("APP"), F.col("appname"))))
        .when(non_blank(F.col("appid")), _tag("app", F.col("appid")))
        .otherwise(_tag("plain", F.lit(None).cast("string"))),
    )


def event_lon() -> Column:
    """The event's longitude text parsed as a double (0 when unparseable)."""
    return parse_double(F.col("long"))


def event_lat() -> Column:
    """The event's latitude text parsed as a double (0 when unparseable)."""
    return parse_double(F.col("lat"))


CELL_COLUMN = "_cell"


def with_event_cell(df: DataFrame) -> DataFrame:
    """Add ``_cell``: the event's 8-character geohash, NULL outside the coordinate box.

    Coordinates are parsed once per row in their own projection.
    """
    parsed = df.withColumns({"_lon": event_lon(), "_lat": event_lat()})
    return with_geohash(parsed, "_lon", "_lat", CELL_COLUMN).drop("_lon", "_lat")


def area_candidates() -> Column:
    """A ``cell`` lookup for located events (needs :func:`with_event_cell` first)."""
    return _tags(_tag("cell", F.col(CELL_COLUMN)))


TAGGERS = {
    "slot": slot_tags,
    "app": app_candidates,
    "channel": channel_tags,
    "device": device_tags,
    "keyword": keyword_candidates,
    "region": region_tags,
    "area": area_candidates,
}


def tag_candidates(taggers: list[str]) -> Column:
    """All tags of ``taggers`` for one event, concatenated, duplicates kept."""
    unknown = set(taggers) - set(TAGGERS)
    if unknown:
        raise ValueError(f"unknown taggers: {sorted(unknown)}")
    return F.concat(*[TAGGERS[name]() for name in taggers])


def cache_lists(cache: DataFrame) -> DataFrame:
    """Area cache as ``(geohash, areas)``: comma-split, empty items dropped.

    ``''`` gives an empty list (looked up, nothing found); NULL stays NULL (lost).
    """
    items = F.split(F.col("areas"), ",", -1)
    return cache.select("geohash",
                        F.when(F.col("areas").isNotNull(),
                               F.filter(items, lambda a: a != "")).alias("areas"))


CANDIDATES_COLUMN = "_candidates"


def with_tag_candidates(df: DataFrame, keys: list, taggers: list[str]) -> DataFrame:
    """The ``keys`` of each event with all its tag candidates in one column."""
    if "area" in taggers:
        df = with_event_cell(df)
    return df.select(*keys, tag_candidates(taggers).alias(CANDIDATES_COLUMN))


def _candidate_rows(df: DataFrame, keys: list[str], candidates: Column) -> DataFrame:
    return (explode_rows(df, keys, candidates, "_t")
            .select(*keys, F.col("_t.kind").alias("kind"), F.col("_t.tag").alias("tag"),
                    F.lit(1).alias("weight")))


def explode_candidates(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row ``(keys..., kind, tag, weight=1)`` per candidate of :func:`with_tag_candidates`."""
    return _candidate_rows(df, keys, F.col(CANDIDATES_COLUMN))


def explode_tags(df: DataFrame, keys: list[str], taggers: list[str]) -> DataFrame:
    """One row ``(keys..., kind, tag, weight=1)`` per tag candidate of each event."""
    if "area" in taggers:
        df = with_event_cell(df)
    return _candidate_rows(df, keys, tag_candidates(taggers))


def resolve_tags(rows: DataFrame, keys: list[str], apps: DataFrame | None = None,
                 stop: DataFrame | None = None, areas: DataFrame | None = None) -> DataFrame:
    """Finish candidate rows ``(keys..., kind, tag, weight)`` into ``(keys..., tag, weight)``.

    All lookups form one table keyed by ``(kind, tag)`` that says which tags a
    candidate turns into, so there is one join, broadcast or split as Spark sees
    fit. Stop words turn into no tag. Without ``stop`` keywords pass unfiltered,
    without ``apps`` an app tag falls back to its ID, and without ``areas`` cells
    give no tags.
    """
    def lookup(table: DataFrame, kind: str, tag: Column, found: Column) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), tag.alias("tag"),
                            found.cast("array<string>").alias("_found"), F.lit(True).alias("_known"))

    lookups = []
    if stop is not None:
        lookups.append(lookup(stop.select("word").distinct(), "keyword",
                              F.concat(F.lit("K"), F.col("word")), F.array()))
    if apps is not None:
        lookups.append(lookup(apps, "app", F.col("appid"),
                              F.array(F.concat(F.lit("APP"), F.coalesce("appname", "appid")))))
    if areas is not None:
        lookups.append(lookup(areas, "cell", F.col("geohash"), F.col("areas")))
    out = rows.select(*keys, "kind", "tag", "weight")
    finished = (F.when(F.col("kind") == "app", F.array(F.concat(F.lit("APP"), F.col("tag"))))
                .when(F.col("kind") != "cell", F.array(F.col("tag"))))
    if lookups:
        out = out.join(reduce(DataFrame.unionByName, lookups), ["kind", "tag"], "left")
        finished = F.when(F.col("_known"), F.col("_found")).otherwise(finished)
    return explode_rows(out.select(*keys, "weight", finished.alias("_tags")),
                        [*keys, "weight"], F.col("_tags"), "tag").select(*keys, "tag", "weight")
