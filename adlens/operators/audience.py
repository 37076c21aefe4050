"""Advertiser audiences: who saw an ad how often, what led to a click, and who is alike.

Repeated deliveries of an event share its ``sessionid`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.events import event_time
from adlens.functions.funnel import is_click, is_impression
from adlens.functions.ids import primary_id
from adlens.session import saved

# Tables with up to this many users or tags (some 50 MB) go to every task, so that profiles stay in place.
SENT_ROWS = 500_000

# Time is cut into stretches of this many seconds, so that a very busy user is many groups.
STRETCH = 3600


def _ad_events(df: DataFrame, kind: Column) -> DataFrame:
    return (df.where(kind).select("sessionid", "advertisersid", primary_id().alias("user_id"),
                                  F.unix_timestamp(event_time()).alias("at"))
            .dropDuplicates(["sessionid"]))


def impression_frequency(df: DataFrame) -> DataFrame:
    """``(advertisersid, impressions, users)``: users by how many impressions reached them."""
    seen = (_ad_events(df, is_impression()).where("user_id is not null")
            .groupBy("advertisersid", "user_id").agg(F.count("*").alias("impressions")))
    return seen.groupBy("advertisersid", "impressions").agg(F.count("*").alias("users"))


def click_attribution(df: DataFrame) -> DataFrame:
    """Each click with the latest earlier impression of the same user and advertiser.

    Within a stretch of time a running window finds it. Clicks without one
    there take the last impression of an earlier stretch, which is found among
    one row per stretch.
    """
    clicks = _ad_events(df, is_click())
    usable = "user_id is not null and at is not null and advertisersid <> 0"
    key = ["user_id", "advertisersid"]
    stretch = F.floor(F.col("at") / STRETCH).alias("stretch")
    impressions = (_ad_events(df, is_impression()).where(usable).groupBy(*key, "at")
                   .agg(F.min("sessionid").alias("sessionid")))
    shown = F.struct("at", "sessionid")
    moments = (impressions.select(*key, "at", stretch, shown.alias("shown"), F.lit(None).cast("string").alias("click"))
               .unionByName(clicks.where(usable).select(
                   *key, "at", stretch, F.lit(None).cast("struct<at:bigint,sessionid:string>").alias("shown"),
                   F.col("sessionid").alias("click"))))
    running = (Window.partitionBy(*key, "stretch").orderBy("at", F.col("click").isNotNull())
               .rowsBetween(Window.unboundedPreceding, 0))
    before = Window.partitionBy(*key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (moments.groupBy(*key, "stretch").agg(F.max("shown").alias("latest"))
               .withColumn("earlier", F.last("latest", ignorenulls=True).over(before)).drop("latest"))
    credited = (moments.withColumn("shown", F.last("shown", ignorenulls=True).over(running))
                .where("click is not null").join(earlier, [*key, "stretch"])
                .select(F.col("click").alias("sessionid"), F.coalesce("shown", "earlier").alias("shown")))
    return (clicks.join(credited, "sessionid", "left")
            .select("sessionid", "user_id", "advertisersid", F.col("shown.sessionid").alias("impression_sessionid"),
                    (F.col("at") - F.col("shown.at")).alias("seconds")))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once, and sent to every task that joins it unless it is large."""
    table = saved(df, name)
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def lookalike_audience(df: DataFrame, profiles: DataFrame, advertiser: int) -> DataFrame:
    """Score users who never clicked ``advertiser``'s ads by likeness to those who did.

    ``profiles`` holds (user_id, tag, weight). The score is the cosine
    similarity of a user's weights and the summed weights of all clickers.
    """
    clicked = is_click() & (F.col("advertisersid") == advertiser)
    seeds = _stored(_ad_events(df, clicked).where("user_id is not null").select("user_id").distinct(), "clickers")
    weight = F.col("weight").cast("double")
    wanted = _stored(profiles.join(seeds, "user_id", "left_semi").groupBy("tag").agg(F.sum(weight).alias("wanted")), "wanted-tags")
    size = wanted.agg(F.sqrt(F.sum(F.col("wanted") ** 2)).alias("size")).first().size or 0.0
    # Clickers leave after the sums, when there is one row per user to compare with them.
    sums = (profiles.join(wanted, "tag", "left").groupBy("user_id")
            .agg(F.sum(weight * F.col("wanted")).alias("shared"), F.sqrt(F.sum(weight ** 2)).alias("own"))
            .join(seeds, "user_id", "left_anti"))
    score = F.least(F.lit(1.0), F.col("shared") / F.nullif(F.col("own") * F.lit(size), F.lit(0.0)))
    return sums.select("user_id", F.coalesce(F.when(F.col("shared").isNotNull(), score), F.lit(0.0)).alias("score"))


# A tag runs up to the next item that is a number, which is its weight.
TAG_AND_WEIGHT = r"(?s)([^,]*+(?:,(?![0-9]{1,18}(?:,|\z))[^,]*+)*+),([0-9]{1,18})(?:,|\z)"


def lasting_profiles(stored: DataFrame) -> DataFrame:
    """Merge the stored days of each user: weight, number of days and last day of every tag."""
    def parts(group: int) -> Column:
        return F.regexp_extract_all("tags", F.lit(TAG_AND_WEIGHT), F.lit(group))

    pairs = (stored.dropDuplicates(["user_id", "day"])
             .select("user_id", "day", F.explode(F.arrays_zip(parts(1).alias("tag"), parts(2).alias("weight"))).alias("p")))
    return (pairs.groupBy("user_id", "day", F.col("p.tag").alias("tag"))
            .agg(F.sum(F.col("p.weight").cast("bigint")).alias("weight"))
            .groupBy("user_id", "tag")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("days"), F.max("day").alias("last_day")))


def advertiser_overlap(df: DataFrame) -> DataFrame:
    """How many users each pair of advertisers shares, beside the size of both audiences.

    Users who saw the same advertisers are counted first, so pairs are formed once
    per distinct set of advertisers, not once per user.
    """
    sets = (df.where(is_impression()).select("advertisersid", primary_id().alias("user_id"))
            .where("user_id is not null and advertisersid <> 0")
            .groupBy("user_id").agg(F.array_sort(F.collect_set("advertisersid")).alias("advertisers"))
            .groupBy("advertisers").agg(F.count("*").alias("users")))
    sizes = (sets.select(F.explode("advertisers").alias("id"), "users")
             .groupBy("id").agg(F.sum("users").alias("size")))
    pairs = (sets.select("advertisers", "users", F.posexplode("advertisers").alias("at", "advertiser"))
             .select("advertiser", "users", F.explode(F.expr("slice(advertisers, at + 2, size(advertisers))")).alias("other"))
             .groupBy("advertiser", "other").agg(F.sum("users").alias("shared")))
    return (pairs.join(sizes.select(F.col("id").alias("advertiser"), F.col("size").alias("advertiser_users")), "advertiser")
            .join(sizes.select(F.col("id").alias("other"), F.col("size").alias("other_users")), "other")
            .select("advertiser", "other", "shared", "advertiser_users", "other_users"))


def click_bursts(df: DataFrame, seconds: int, limit: int) -> DataFrame:
    """Clicks from addresses that clicked at least ``limit`` times within some ``seconds``.

    ``burst`` is the largest number of clicks from the same ``ip`` in any span of
    ``seconds`` that holds the click. Clicks are first counted per address and
    second. Windows then run over a stretch of time and its two neighbours, so a
    very busy address is many groups, each as large as a stretch has seconds.
    """
    clicks = (df.where(is_click()).select("sessionid", "ip", event_time().alias("clicked_at"))
              .where("clicked_at is not null and ip <> ''").dropDuplicates(["sessionid"])
              .withColumn("at", F.unix_timestamp("clicked_at")))
    stretch = max(seconds, STRETCH)
    own = F.floor(F.col("at") / stretch)
    counts = (clicks.groupBy("ip", "at").agg(F.count("*").alias("clicks"))
              .withColumn("own", own).withColumn("stretch", F.explode(F.array(own - 1, own, own + 1))))
    along = Window.partitionBy("ip", "stretch").orderBy("at")
    bursts = (counts.withColumn("ahead", F.sum("clicks").over(along.rangeBetween(0, seconds - 1)))
              .withColumn("burst", F.max("ahead").over(along.rangeBetween(1 - seconds, 0)))
              .where((F.col("own") == F.col("stretch")) & (F.col("burst") >= limit)).select("ip", "at", "burst"))
    return clicks.join(bursts, ["ip", "at"]).select("sessionid", "ip", "clicked_at", "burst")
