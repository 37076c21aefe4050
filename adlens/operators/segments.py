"""Audience segments: users grouped by what their profiles have in common.

This is k-means over tag weights scaled to length 1. Profiles stay one row per
user and tag, and centres one row per segment and tag, so neither a user with
very many tags nor a large vocabulary has to fit one task. Each round joins the
two on the tag; the centres go to every task only while they are small. Tables
of users are stored in buckets by user, so joins and sums per user move no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import saved, scratch_path

# The division has settled once no more than this share of users would move.
MOVING = 0.02
# Squared distances up to this are rounding errors between equal profiles.
SAME = 1e-9
# Centres with up to this many weights (some 50 MB) go to every task, so that profiles stay in place.
SENT_WEIGHTS = 500_000


class SegmentsDidNotSettle(RuntimeError):
    """Raised when too many users still change segments after the last round."""


def scaled_profiles(profiles: DataFrame) -> DataFrame:
    """``(user_id, tag, weight)`` with the squares of each user's weights adding up to 1."""
    weight = F.col("weight").cast("double")
    lengths = profiles.groupBy("user_id").agg(F.sqrt(F.sum(weight ** 2)).alias("length"))
    return profiles.join(lengths, "user_id").select("user_id", "tag", (weight / F.col("length")).alias("weight"))


def nearest(scaled: DataFrame, centres: DataFrame) -> DataFrame:
    """``(user_id, distance, segment)``: each user's nearest centre, with the squared distance."""
    sizes = centres.groupBy("segment").agg(F.sum(F.col("centre") ** 2).alias("square"), F.count("*").alias("tags")).collect()
    by_tag = centres.groupBy("tag").agg(*[
        F.sum(F.when(F.col("segment") == s.segment, F.col("centre"))).alias(f"c{s.segment}") for s in sizes])
    if sum(s.tags for s in sizes) <= SENT_WEIGHTS:
        by_tag = F.broadcast(by_tag)
    shared = scaled.join(by_tag, "tag", "left").groupBy("user_id").agg(*[
        F.coalesce(F.sum(F.col("weight") * F.col(f"c{s.segment}")), F.lit(0.0)).alias(f"c{s.segment}") for s in sizes])
    options = F.array(*[F.struct((1 + s.square - 2 * F.col(f"c{s.segment}")).alias("distance"),
                                 F.lit(s.segment).alias("segment")) for s in sizes])
    return shared.select("user_id", F.array_min(options).alias("nearest")).select("user_id", "nearest.*")


def _draw(users: DataFrame) -> str | None:
    """One user, drawn with a chance in proportion to ``distance``; reruns draw the same."""
    chance = (F.pmod(F.xxhash64("user_id"), F.lit(1 << 32)) + 1) / float((1 << 32) + 1)
    drawn = users.where(F.col("distance") > SAME).agg(
        F.min(F.struct(-F.log(chance) / F.col("distance"), "user_id")).alias("first")).first().first
    return drawn.user_id if drawn else None


def _seeds(scaled: DataFrame, k: int) -> DataFrame | None:
    """The profiles of up to ``k`` users as first centres, each unlike those before it."""
    seeds = None
    for segment in range(k):
        users = nearest(scaled, seeds) if seeds else scaled.select("user_id", F.lit(1.0).alias("distance")).distinct()
        user = _draw(users)
        if user is None:
            break
        seed = scaled.where(F.col("user_id") == user).select(
            F.lit(segment).alias("segment"), "tag", F.col("weight").alias("centre"))
        seeds = saved(seeds.unionByName(seed) if seeds else seed, "segment-seeds")
    return seeds


def _settled(profiles: DataFrame, k: int, rounds: int,
             by_user: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The segment of each user and the centres, with tables of users stored by ``by_user``."""
    spark = profiles.sparkSession
    scaled = by_user(scaled_profiles(profiles), "scaled")
    seeds = _seeds(scaled, k)
    if seeds is None:
        return (spark.createDataFrame([], "user_id string, distance double, segment int"),
                spark.createDataFrame([], "segment int, tag string, centre double"))
    wanted = {row.segment for row in seeds.select("segment").distinct().collect()}
    users = by_user(nearest(scaled, seeds), "users")
    for _ in range(rounds):
        sizes = {row.segment: row["count"] for row in users.groupBy("segment").count().collect()}
        for empty in wanted - set(sizes):
            # Someone badly placed starts an empty segment anew.
            user = _draw(users.where(F.col("segment").isin([s for s, n in sizes.items() if n > 1])))
            users = users.withColumn("segment", F.when(F.col("user_id") == user, empty).otherwise(F.col("segment")))
        members = users.groupBy("segment").agg(F.count("*").alias("users"))
        centres = saved(scaled.join(users, "user_id").groupBy("segment", "tag").agg(F.sum("weight").alias("total"))
                        .join(members, "segment")
                        .select("segment", "tag", (F.col("total") / F.col("users")).alias("centre")), "segment-centres")
        after = by_user(nearest(scaled, centres), "users")
        moved = (users.select("user_id", F.col("segment").alias("old")).join(after, "user_id")
                 .where(F.col("old") != F.col("segment")).count())
        if moved <= MOVING * sum(sizes.values()) and wanted == set(sizes):
            return users, centres
        users = after
    raise SegmentsDidNotSettle(f"users still change segments after {rounds} rounds")


def audience_segments(profiles: DataFrame, k: int, out: str, rounds: int = 100) -> DataFrame:
    """Divide the users of ``profiles`` into ``k`` segments: ``(user_id, segment)``.

    ``out`` gets three tables: ``users``, the result; ``sizes`` with the users of
    each segment; and ``centres``, the mean scaled weight per segment and tag.
    :func:`nearest` places new users by these. With fewer than ``k`` different
    profiles there are as many segments as profiles.
    """
    spark = profiles.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = []

    def by_user(df: DataFrame, name: str) -> DataFrame:
        tables.append(f"spark_catalog.default.adlens_{name}_{uuid.uuid4().hex}")
        (df.write.bucketBy(buckets, "user_id").sortBy("user_id").format("parquet")
         .option("path", scratch_path(spark, f"segment-{name}")).saveAsTable(tables[-1]))
        return spark.table(tables[-1])

    try:
        # All that follows finds the rows of a user in one place.
        users, centres = _settled(profiles.repartition(buckets, "user_id"), k, rounds, by_user)
        users.select("user_id", "segment").write.parquet(f"{out}/users")
        centres.write.parquet(f"{out}/centres")
    finally:
        for table in tables:  # only their names: the files stay
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    placed = spark.read.parquet(f"{out}/users")
    placed.groupBy("segment").agg(F.count("*").alias("users")).write.parquet(f"{out}/sizes")
    return placed
