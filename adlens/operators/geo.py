"""Location enrichment: geohash cells, the business-area cache and the geocoder.

Events inside the coordinate box are bucketed into 8-character geohash cells.
A cache maps each cell to its business areas. Cells the cache lacks are
resolved by a caller-supplied geocoder ``resolver(lon, lat) -> JSON text``,
called from Spark tasks once per distinct cell at the cell's smallest point.
The resolver's answers are written out before anything reads them, so a
retried downstream task never calls the geocoder again. The resolver must
tolerate being called twice for a point, since a task can be retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.geo import in_box, with_geohash
from adlens.functions.text import parse_double
from adlens.operators.funnel import event_day
from adlens.operators.tags import cache_lists, event_lat, event_lon
from adlens.session import scratch_path
from adlens.sources.geocode import business_areas, status_code
from adlens.sources.store import KeyedStore

Resolver = Callable[[float, float], "str | None"]

# Tasks that call the geocoder, unless the caller sets another number.
CALLING_TASKS = 16


def event_geo_cells(df: DataFrame) -> DataFrame:
    """``(sessionid, lon, lat, geohash)`` for each event inside the coordinate box."""
    located = df.select("sessionid", event_lon().alias("lon"), event_lat().alias("lat"))
    return (with_geohash(located.where(in_box(F.col("lon"), F.col("lat"))), "lon", "lat", "geohash")
            .select("sessionid", "lon", "lat", "geohash"))


def area_lists(cache: DataFrame) -> DataFrame:
    """The cache as ``(geohash, areas array)``, whether stored as text or as a list."""
    if isinstance(cache.schema["areas"].dataType, T.ArrayType):
        return cache.select("geohash", "areas")
    return cache_lists(cache)


def visited_cells(cells: DataFrame) -> DataFrame:
    """Per visited cell: its smallest (lon, lat) point and the number of event rows."""
    return (cells.groupBy("geohash")
            .agg(F.min(F.struct("lon", "lat")).alias("_p"), F.count(F.lit(1)).alias("events"))
            .select("geohash", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"), "events"))


def cells_with_areas(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Each visited cell with whether it is cached, its cached areas and its event rows."""
    lists = area_lists(cache).withColumn("_cached", F.lit(True))
    visited = cells.groupBy("geohash").agg(F.count(F.lit(1)).alias("events"))
    return (visited.join(lists, "geohash", "left")
            .select("geohash", F.coalesce("_cached", F.lit(False)).alias("cached"), "areas", "events"))


def area_cache_misses(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Visited cells the cache lacks or holds as NULL, with their lookup point."""
    answered = area_lists(cache).where(F.col("areas").isNotNull()).select("geohash")
    return visited_cells(cells).join(answered, "geohash", "left_anti")


def area_tags(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """One unprefixed tag per cached area of each located event's cell, in order."""
    lists = area_lists(cache).where(F.size("areas") > 0)
    return (cells.join(lists, "geohash")
            .select("sessionid", F.explode("areas").alias("tag"), F.lit(1).alias("weight")))


def resolve_points(points: DataFrame, resolver: Resolver, lon_col: str = "lon",
                   lat_col: str = "lat", partitions: int = CALLING_TASKS) -> DataFrame:
    """Add ``body``: the resolver's JSON answer for each row's point, from Spark tasks.

    ``partitions`` is the number of tasks that call the geocoder, and so bounds
    how many calls run at once. Each point is asked for once. A call that raises
    gives a NULL body, which counts as a failed lookup; the next refresh asks again.
    """
    points = points.repartition(partitions)
    schema = T.StructType(points.schema.fields + [T.StructField("body", T.StringType(), True)])

    def call_resolver(batches):
        def ask(lon, lat):
            try:
                return resolver(lon, lat)
            except Exception:
                return None

        for pdf in batches:
            bodies = [ask(float(lon), float(lat)) for lon, lat in zip(pdf[lon_col], pdf[lat_col])]
            yield pdf.assign(body=bodies)

    return points.mapInPandas(call_resolver, schema)


def answered_areas(body: F.Column) -> F.Column:
    """Business areas of a geocoder answer; NULL when the lookup failed."""
    return F.when(body.isNotNull() & (status_code(body) != 0), business_areas(body))


def area_store(spark: SparkSession, path: str) -> KeyedStore:
    """The stored business-area cache at ``path``, split by the first letters of the geohash."""
    return KeyedStore(spark, path, ["geohash"], partition_by="geohash", partition_prefix=2)


def refresh_area_store(cells: DataFrame, store: KeyedStore, resolver: Resolver,
                       seed: DataFrame | None = None,
                       partitions: int = CALLING_TASKS) -> DataFrame:
    """Complete a stored area cache for the visited cells, and return its content.

    A new store is first filled from ``seed``. Cells whose entry is absent or
    NULL are asked for once each, at their smallest point, and only the store
    partitions that hold them are rewritten. Empty answers are stored as well;
    a failed lookup is stored as NULL, so only a later run asks again.
    ``lookups`` counts the runs that asked for a cell.
    """
    current = store.read()
    if current is None:
        none = cells.sparkSession.createDataFrame([], "geohash string, areas array<string>")
        current = store.commit((area_lists(seed) if seed is not None else none)
                               .withColumn("lookups", F.lit(0).cast("bigint")), note="seed")
    misses = (area_cache_misses(cells, current).select("geohash", "lon", "lat")
              .join(current.select("geohash", "lookups"), "geohash", "left"))
    resolved = resolve_points(misses, resolver, partitions=partitions).select(
        "geohash", answered_areas(F.col("body")).alias("areas"),
        (F.coalesce("lookups", F.lit(0)) + 1).cast("bigint").alias("lookups"))
    return store.upsert(resolved, note="refresh")


def refresh_area_cache(cells: DataFrame, cache: DataFrame, resolver: Resolver, output: str,
                       partitions: int = CALLING_TASKS) -> DataFrame:
    """Complete the area cache stored at ``output``, which starts as ``cache``, for every visited cell.

    A run that finds the store of an earlier one goes on from there.
    """
    store = area_store(cells.sparkSession, output)
    return (refresh_area_store(cells, store, resolver, seed=cache, partitions=partitions)
            .select("geohash", "areas"))


def area_cache_upkeep(df: DataFrame, cache: DataFrame, resolver: Resolver, output: str,
                      partitions: int = CALLING_TASKS) -> DataFrame:
    """Refresh the area cache stored at ``output`` once per event day, in order of the days.

    Events without a day form the last run. Returns ``(geohash, areas, lookups)``.
    """
    spark = df.sparkSession
    store = area_store(spark, output)
    located = df.select(event_day().alias("day"), event_lon().alias("lon"), event_lat().alias("lat"))
    cells = with_geohash(located.where(in_box(F.col("lon"), F.col("lat"))), "lon", "lat", "geohash")
    # The events are read once. Sorted by day, so that a run reads only the files of its own day.
    path = scratch_path(spark, "daily-cells")
    (cells.groupBy("day", "geohash").agg(F.min(F.struct("lon", "lat")).alias("point"))
     .select("day", "geohash", "point.*").orderBy("day").write.parquet(path))
    visited = spark.read.parquet(path)
    days = [row[0] for row in visited.select("day").distinct().orderBy(F.col("day").asc_nulls_last()).collect()]
    for day in days:
        refresh_area_store(visited.where(F.col("day").eqNullSafe(day)), store, resolver, seed=cache,
                           partitions=partitions)
    content = store.read()
    return content if content is not None else refresh_area_store(visited, store, resolver, seed=cache)


def geocode_points(df: DataFrame, resolver: Resolver, output: str,
                   partitions: int = CALLING_TASKS) -> DataFrame:
    """Resolve each distinct ``long,lat`` text of located events, without the cache.

    The text is split at its first comma and both halves parsed as doubles.
    Failed lookups give an empty list. Answers are stored at ``output``.
    """
    spark = df.sparkSession
    located = df.where(in_box(event_lon(), event_lat()))
    points = (located.select(F.concat(F.col("long"), F.lit(","), F.col("lat")).alias("point"))
              .distinct())
    parsed = points.select(
        "point",
        parse_double(F.substring_index("point", ",", 1)).alias("lon"),
        parse_double(F.regexp_extract("point", "(?s)^[^,]*,(.*)\\z", 1)).alias("lat"),
    )
    answers = resolve_points(parsed, resolver, partitions=partitions)
    (answers.select("point", F.coalesce(answered_areas(F.col("body")),
                                        F.array().cast("array<string>")).alias("areas"))
     .write.mode("errorifexists").parquet(output))
    return spark.read.parquet(output)


def business_area_tags(cells: DataFrame, cache: DataFrame, resolver: Resolver, output: str,
                       partitions: int = CALLING_TASKS) -> DataFrame:
    """Refresh the cache for the visited cells, then tag each located event with its areas."""
    refreshed = refresh_area_cache(cells, cache, resolver, output, partitions=partitions)
    return area_tags(cells, refreshed)
