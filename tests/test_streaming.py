"""Streaming jobs: final results equal the batch results, and restarts resume
from the checkpoint without counting a file twice."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adlens.operators import funnel
from adlens.operators.identity import with_primary_id
from adlens.operators.profiles import keyed_tag_weights
from adlens.operators.stores import serialize_profiles
from adlens.operators.tags import DAILY_TAGGERS
from adlens.plans import stores
from adlens.plans.profiles import cached_areas
from adlens.plans.tables import stop_words
from adlens.sources.events import read_events
from adlens.sources.store import KeyedStore
from adlens.streaming import events as st
from tests.conftest import data_dir


def _split_events(spark, folder: str) -> tuple[str, str]:
    """Write the sf0.001 events as two files landing one after the other."""
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ad_events.parquet"))
    first = events.where(F.col("requestdate") < "2026-03-05")
    second = events.where(~(F.col("requestdate") < "2026-03-05"))
    first.coalesce(1).write.parquet(f"{folder}/batch1")
    second.coalesce(1).write.parquet(f"{folder}/batch2")
    os.makedirs(f"{folder}/landing")
    return f"{folder}/batch1", f"{folder}/batch2"


def _land(src: str, landing: str, name: str) -> None:
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.link(os.path.join(src, part), os.path.join(landing, name))


def _same(a, b) -> None:
    rows_a = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in a.collect())
    rows_b = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in b.collect())
    assert rows_a == rows_b


def test_location_totals_resume_from_checkpoint(spark, workdir):
    b1, b2 = _split_events(spark, workdir)
    landing = f"{workdir}/landing"
    _land(b1, landing, "part-1.parquet")
    first = st.location_totals(spark, st.event_stream(spark, landing), f"{workdir}/table",
                               f"{workdir}/ckpt")
    _same(first, funnel.location_report(read_events(spark, b1)))
    _land(b2, landing, "part-2.parquet")
    st.location_totals(spark, st.event_stream(spark, landing), f"{workdir}/table", f"{workdir}/ckpt")
    st.location_totals(spark, st.event_stream(spark, landing), f"{workdir}/table", f"{workdir}/ckpt")
    final = KeyedStore(spark, f"{workdir}/table", []).read()
    _same(final, funnel.location_report(read_events(spark, landing)))


def test_hourly_funnel_counts_late_rows_in_their_hour(spark, workdir):
    b1, b2 = _split_events(spark, workdir)
    landing = f"{workdir}/landing"
    _land(b2, landing, "part-2.parquet")
    st.hourly_funnel(spark, st.event_stream(spark, landing), f"{workdir}/table", f"{workdir}/ckpt")
    _land(b1, landing, "part-1.parquet")
    hourly = st.hourly_funnel(spark, st.event_stream(spark, landing), f"{workdir}/table",
                              f"{workdir}/ckpt")
    events = read_events(spark, landing)
    timed = events.withColumn("t", st.event_time()).where(F.col("t").isNotNull())
    expected = funnel.funnel_totals(timed).where("rules = 'report'").first()
    got = hourly.agg(F.sum("wins").alias("wins"), F.sum("clicks").alias("clicks")).first()
    assert (got["wins"], got["clicks"]) == (expected["wins"], expected["clicks"])
    assert hourly.where(F.minute("window_start") != 0).count() == 0


def test_daily_profile_stream_matches_batch_and_replays(spark, workdir):
    b1, b2 = _split_events(spark, workdir)
    landing = f"{workdir}/landing"
    folder = data_dir("sf0.001")
    stop, areas = stop_words(spark, folder), cached_areas(spark, folder)
    store = stores.open_profile_store(spark, folder, f"{workdir}/store")
    seed = store.read()
    for name, src in (("part-1.parquet", b1), ("part-2.parquet", b2)):
        _land(src, landing, name)
        st.daily_profile_stream(spark, st.event_stream(spark, landing), stop, areas, store,
                                f"{workdir}/sums", f"{workdir}/ckpt")
    final = store.read()
    events = read_events(spark, landing)
    day = funnel.event_day()
    dated = with_primary_id(events.withColumn("day", day).where(F.col("day").isNotNull()))
    touched = dated.select("user_id", "day").distinct()
    assert final.join(touched, ["user_id", "day"], "left_semi").count() == touched.count()
    untouched = seed.join(touched, ["user_id", "day"], "left_anti")
    assert untouched.exceptAll(final).count() == 0
    assert final.count() == final.select("user_id", "day").distinct().count()
    batch = serialize_profiles(
        keyed_tag_weights(dated, ["user_id", "day"], DAILY_TAGGERS, stop=stop, areas=areas),
        ["user_id", "day"]).select("user_id", "day", "tags")
    _same(final.join(touched, ["user_id", "day"], "left_semi"), batch)


def test_watermarked_hours_drop_rows_later_than_the_bound(spark, workdir):
    from tests.helpers import event_rows

    def clicks(times):
        # Click events at made-up times, one row per time.
        return event_rows(spark, [{"requestmode": 3, "iseffective": 1, "requestdate": t}
                                  for t in times])

    landing = f"{workdir}/landing"
    clicks(["2026-03-05 10:10:00", "2026-03-05 10:20:00"]).coalesce(1) \
        .write.parquet(f"{workdir}/b1")
    clicks(["2026-03-05 14:05:00", "2026-03-05 10:30:00", "2026-03-05 13:10:00"]).coalesce(1) \
        .write.parquet(f"{workdir}/b2")
    clicks(["2026-03-05 18:00:00", "2026-03-05 11:00:00", "2026-03-05 10:40:00"]).coalesce(1) \
        .write.parquet(f"{workdir}/b3")
    os.makedirs(landing)
    result = None
    for i, batch in enumerate(("b1", "b2", "b3")):
        _land(f"{workdir}/{batch}", landing, f"part-{i}.parquet")
        result = st.hourly_funnel(spark, st.event_stream(spark, landing), f"{workdir}/table",
                                  f"{workdir}/ckpt", lateness="2 hours")
    got = {r["window_start"].hour: r["clicks"] for r in result.collect()}
    # After the second file the watermark is 12:05, so the 10:30 row still counts and the
    # third file's 11:00 and 10:40 rows are dropped; hours up to 15:00 are final once
    # 18:00 arrives, and the 18:00 hour is not.
    assert got == {10: 3, 13: 1, 14: 1}


def test_two_profile_streams_feed_one_store(spark, sf0001, workdir):
    events = read_events(spark, f"{sf0001}/ad_events.parquet")
    halves = [events.where("crc32(sessionid) % 2 = 0"), events.where("crc32(sessionid) % 2 = 1")]
    stop = spark.createDataFrame([], "word string")
    areas = spark.createDataFrame([], "geohash string, areas array<string>")
    store = KeyedStore(spark, f"{workdir}/profiles", ["user_id", "day"], partition_by="day")
    for i, half in enumerate(halves):
        half.write.parquet(f"{workdir}/in{i}")
        for _ in range(2):  # the second run finds nothing new
            st.daily_profile_stream(spark, st.event_stream(spark, f"{workdir}/in{i}"), stop, areas, store,
                                 f"{workdir}/sums", f"{workdir}/ckpt{i}")
    dated = with_primary_id(events.withColumn("day", funnel.event_day()).where("day is not null"))
    expected = serialize_profiles(keyed_tag_weights(dated, ["user_id", "day"], DAILY_TAGGERS, stop=stop, areas=areas),
                                  ["user_id", "day"]).select("user_id", "day", "tags")
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, expected.collect()))


def test_replayed_profile_batch_counts_once(spark, workdir):
    from tests.helpers import event_rows

    stop = spark.createDataFrame([], "word string")
    areas = spark.createDataFrame([], "geohash string, areas array<string>")
    store = KeyedStore(spark, f"{workdir}/profiles", ["user_id", "day"], partition_by="day")

    class Interrupted(KeyedStore):
        """Stops the stream once a batch has written its sums, but not yet the profiles."""

        def upsert(self, updates, note=""):
            raise InterruptedError

    def run(store=store):
        return st.daily_profile_stream(spark, st.event_stream(spark, f"{workdir}/in"), stop, areas, store,
                                       f"{workdir}/sums", f"{workdir}/ckpt")

    sums = KeyedStore(spark, f"{workdir}/sums", ["user_id", "day", "tag", "stream"], partition_by="day")
    os.makedirs(f"{workdir}/in")
    days = ["2026-03-04", "2026-03-05", "2026-03-05"]
    for i, day in enumerate(days):
        event_rows(spark, [{"imei": "a", "requestdate": f"{day} 10:00:00", "appname": "x", "appid": "1"}] * (i + 1)) \
            .coalesce(1).write.parquet(f"{workdir}/b{i}")
        _land(f"{workdir}/b{i}", f"{workdir}/in", f"part-{i}.parquet")
        if i == 2:
            earlier = sums.partitions()
            with pytest.raises(StreamingQueryException):
                run(Interrupted(spark, store.root, store.keys, partition_by="day"))
        final = run()
    assert {r.day: (r.before, r.weight) for r in sums.read().collect()} == {"2026-03-04": (0, 1), "2026-03-05": (2, 5)}
    batch = with_primary_id(read_events(spark, f"{workdir}/in").withColumn("day", funnel.event_day()))
    _same(final, serialize_profiles(keyed_tag_weights(batch, ["user_id", "day"], DAILY_TAGGERS, stop=stop, areas=areas),
                                    ["user_id", "day"]).select("user_id", "day", "tags"))
    # The batch left the other day's sums where they were.
    assert len(set(earlier.values()) & set(sums.partitions().values())) == 1


def test_daily_area_upkeep_reads_events_once(spark, workdir):
    from adlens.operators.geo import area_cache_upkeep
    from tests.helpers import event_rows

    # Two cells on two days; the geocoder knows nothing of the second one.
    events = event_rows(spark, [
        {"long": lon, "lat": "39.9", "requestdate": day} for day in ("2026-03-04 01:00:00", "2026-03-05 01:00:00", "")
        for lon in ("116.4", "117.9", "116.4")] + [{"long": "0", "lat": "0", "requestdate": "2026-03-06 01:00:00"}])
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    answer = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Made Up Square"}]}}}'
    found = area_cache_upkeep(events.mapInArrow(count, events.schema), cache, lambda lon, lat: answer if lon < 117 else None,
                              f"{workdir}/areas").collect()
    assert reads.value <= 2 * events.count()  # sorting samples its input
    assert sorted((r.areas, r.lookups) for r in found if r.areas) == [(["Made Up Square"], 1)]
    assert [r.lookups for r in found if r.areas is None] == [3]
