"""Structured Streaming jobs over the event log.

Each job reads new event files as they land in a folder and keeps its
progress in a checkpoint folder. Running aggregates live in Spark's state
store (the funnel jobs) or in a keyed store of sums (the profile job); every
micro-batch is merged into a versioned table with ``foreachBatch``. Merges are
idempotent, because they replace rows by key and because a sum remembers its
last batch, so a restart from the checkpoint never counts a batch twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.events import event_time
from adlens.functions.funnel import MEASURES, is_impression, measure_sums
from adlens.operators.funnel import event_day
from adlens.operators.identity import with_primary_id
from adlens.operators.profiles import keyed_tag_weights
from adlens.operators.stores import serialize_profiles
from adlens.operators.tags import DAILY_TAGGERS
from adlens.sources.events import restore_sentinels
from adlens.sources.store import KeyedStore

SUMS_SCHEMA = "user_id string, day string, tag string, stream string, before bigint, weight bigint, batch bigint"


def event_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet event files of ``folder`` (optionally only those matching ``file_glob``).

    The schema is taken once from the files present when the stream starts.
    """
    static = spark.read
    stream = spark.readStream
    if file_glob:
        static = static.option("pathGlobFilter", file_glob)
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    schema = static.parquet(folder).schema
    return restore_sentinels(stream.schema(schema).parquet(folder))


def _run(query_builder, checkpoint: str, trigger_once: bool,
         interval: str = "1 minute") -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if trigger_once
              else writer.trigger(processingTime=interval))
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _replace_each_batch(store: KeyedStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch, note=f"batch {batch_id}")
    return write


def location_totals(spark: SparkSession, events: DataFrame, store_path: str, checkpoint: str,
                    trigger_once: bool = True, interval: str = "1 minute") -> DataFrame:
    """Keep running funnel totals per (province, city) and publish them after every batch.

    The aggregation state lives in the state store; each batch's complete
    result becomes a new version of the table at ``store_path``.
    """
    totals = events.groupBy("provincename", "cityname").agg(*measure_sums("report"))
    store = KeyedStore(spark, store_path, ["provincename", "cityname"])
    builder = totals.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(store))
    _run(builder, checkpoint, trigger_once, interval)
    return store.read()


def hourly_funnel(spark: SparkSession, events: DataFrame, store_path: str, checkpoint: str,
                  lateness: str | None = None, trigger_once: bool = True,
                  interval: str = "1 minute") -> DataFrame:
    """Funnel per clock hour of event time (UTC), bounds given as wall-clock timestamps.

    Without ``lateness`` every row counts in its own hour however late it
    arrives, and all hours are republished after every batch. With a
    lateness bound such as ``"2 hours"``, an hour is finalized once the
    watermark passes its end, emitted once, and rows arriving later for it
    are dropped; the state of finalized hours is released.
    """
    timed = events.withColumn("event_time", event_time()).where(F.col("event_time").isNotNull())
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    # The hour as wall-clock text, so the reported bounds do not depend on the
    # session time zone; it is the same hour as the UTC window it rides along with.
    hour = F.to_timestamp_ntz(F.concat(F.substring("requestdate", 1, 13), F.lit(":00:00")))
    hourly = (timed.withColumn("_hour", hour)
              .groupBy(F.window("event_time", "1 hour"), "_hour")
              .agg(*measure_sums("report"))
              .select(F.col("_hour").alias("window_start"),
                      (F.col("_hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      *MEASURES))
    store = KeyedStore(spark, store_path, ["window_start"])
    if lateness:
        def write(batch: DataFrame, batch_id: int) -> None:
            store.upsert(batch, note=f"batch {batch_id}")
        builder = hourly.writeStream.outputMode("append").foreachBatch(write)
    else:
        builder = hourly.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(store))
    _run(builder, checkpoint, trigger_once, interval)
    content = store.read()
    if content is None:
        schema = ("window_start timestamp_ntz, window_end timestamp_ntz, "
                  + ", ".join(f"{m} {'double' if m in ('spend', 'cost') else 'bigint'}"
                              for m in MEASURES))
        return spark.createDataFrame([], schema)
    return content


def daily_profile_stream(spark: SparkSession, events: DataFrame, stop: DataFrame, areas: DataFrame,
                         profile_store: KeyedStore, sums_path: str, checkpoint: str,
                         trigger_once: bool = True, interval: str = "1 minute") -> DataFrame:
    """Merge streamed events into the daily profile store.

    Every touched (user_id, day) cell is rewritten to that day's full profile
    over all events streamed so far. Each micro-batch is summed per
    (user_id, day, tag) with a partial aggregation, so a heavy user or a
    shared placeholder identifier is spread over many tasks. A store at
    ``sums_path`` keeps one running sum per cell, tag and stream, split by day,
    and a batch reads and rewrites only the days it touches, however long the
    stream has run. Each sum remembers its last batch and what it was before,
    so a batch replayed after a restart takes its own place instead of counting
    twice. Streams with checkpoints of their own can feed one store in turn.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    key = ["user_id", "day", "tag", "stream"]
    sums = KeyedStore(spark, sums_path, key, partition_by="day")
    dated = with_primary_id(events.withColumn("day", event_day()).where(F.col("day").isNotNull()))

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = spark.createDataFrame(batch.select("day").distinct().collect(), "day string")
        new = (keyed_tag_weights(batch, ["user_id", "day"], DAILY_TAGGERS, stop=stop, areas=areas)
               .select("user_id", "day", "tag", F.lit(stream).alias("stream"), F.col("weight").alias("added")))
        stored = sums.read_touched(days)
        if stored is None:
            stored = spark.createDataFrame([], SUMS_SCHEMA)
        before = F.when(F.col("batch") == batch_id, F.col("before")).otherwise(F.col("weight"))
        sums.upsert(new.join(stored, key, "left").withColumn("before", F.coalesce(before, F.lit(0)).cast("bigint"))
                    .select(*key, "before", (F.col("before") + F.col("added")).cast("bigint").alias("weight"),
                            F.lit(batch_id).cast("bigint").alias("batch")), note=f"{stream}-{batch_id}")
        day_sums = sums.read_touched(days)
        touched = (day_sums.where((F.col("stream") == stream) & (F.col("batch") == batch_id))
                   .select("user_id", "day").distinct())
        current = (day_sums.join(touched, ["user_id", "day"], "left_semi")
                   .groupBy("user_id", "day", "tag").agg(F.sum("weight").alias("weight")))
        cells = serialize_profiles(current, ["user_id", "day"]).select("user_id", "day", "tags")
        profile_store.upsert(cells, note=f"{stream}-{batch_id}")

    builder = dated.writeStream.foreachBatch(merge)
    _run(builder, checkpoint, trigger_once, interval)
    return profile_store.read()


def frequency_caps(spark: SparkSession, events: DataFrame, cap: int, store_path: str, checkpoint: str,
                   trigger_once: bool = True, interval: str = "1 minute") -> DataFrame:
    """Users who have seen an advertiser's ads ``cap`` times in a day, and when they reached that.

    Impressions count for the day they were shown, in the order in which they
    arrived. The store keeps the first ``cap`` impressions per user, advertiser and
    day, which is all that later ones can change: an impression that arrived
    earlier takes its place among them, and a repeated delivery, or a batch that is
    replayed after a restart, finds itself there already. A batch reads and
    rewrites only the days it touches, and every batch publishes who is capped.
    """
    key = ["user_id", "advertisersid", "day"]
    store = KeyedStore(spark, store_path, key, partition_by="day")
    shown = (with_primary_id(events.where(is_impression() & (F.col("advertisersid") != 0)))
             .withColumn("arrived", event_time("callbackdate"))
             .where(event_time().isNotNull() & F.col("arrived").isNotNull())
             .select("user_id", "advertisersid", F.substring("requestdate", 1, 10).alias("day"), "arrived", "sessionid"))

    def first(rows: DataFrame) -> DataFrame:
        # Each task passes on no more than ``cap`` rows of a key, however busy it is.
        place = F.row_number().over(Window.partitionBy(*key).orderBy("arrived", "sessionid"))
        return rows.distinct().withColumn("place", place).where(F.col("place") <= cap).drop("place")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = first(batch)
        stored = store.read_touched(new)
        if stored is not None:
            stored = stored.join(new.select(*key).distinct(), key, "left_semi")
            new = first(new.unionByName(stored.select(*key, F.inline("shown"))))
        store.upsert(new.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("arrived", "sessionid"))).alias("shown")),
                     note=f"batch {batch_id}")

    _run(shown.writeStream.foreachBatch(merge), checkpoint, trigger_once, interval)
    content = store.read()
    if content is None:
        return spark.createDataFrame([], "user_id string, advertisersid int, day string, reached_at timestamp")
    return content.where(F.size("shown") == cap).select(*key, F.col("shown")[cap - 1]["arrived"].alias("reached_at"))
