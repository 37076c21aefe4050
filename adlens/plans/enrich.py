"""Named queries that call a geocoder: cache refresh, point lookups and area tags.

Each takes the resolver ``(lon, lat) -> JSON text`` as an argument and
stores its answers under ``output`` (by default a new folder in the shared
checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo
from adlens.plans import tables
from adlens.session import scratch_path


def refresh_area_cache(spark: SparkSession, base_dir: str, resolver: geo.Resolver,
                       output: str | None = None) -> DataFrame:
    """Complete the business-area cache for every visited cell; returns the new version."""
    return geo.refresh_area_cache(geo.event_geo_cells(tables.events(spark, base_dir)),
                                  tables.table(spark, base_dir, "area_cache"), resolver,
                                  output or scratch_path(spark, "area-cache"))


def geocode_points(spark: SparkSession, base_dir: str, resolver: geo.Resolver,
                   output: str | None = None) -> DataFrame:
    """Resolve each distinct longitude,latitude text of located events."""
    return geo.geocode_points(tables.events(spark, base_dir), resolver,
                              output or scratch_path(spark, "geocoded-points"))


def business_area_tags(spark: SparkSession, base_dir: str, resolver: geo.Resolver,
                       output: str | None = None) -> DataFrame:
    """Area tags of located events after refreshing the cache for their cells."""
    return geo.business_area_tags(geo.event_geo_cells(tables.events(spark, base_dir)),
                                  tables.table(spark, base_dir, "area_cache"), resolver,
                                  output or scratch_path(spark, "area-tags"))


def area_cache_upkeep(spark: SparkSession, base_dir: str, resolver: geo.Resolver,
                      output: str | None = None) -> DataFrame:
    """Keep the business-area cache current from day to day, asking only for unsolved cells."""
    return geo.area_cache_upkeep(tables.events(spark, base_dir), tables.table(spark, base_dir, "area_cache"),
                                 resolver, output or scratch_path(spark, "area-upkeep"))
