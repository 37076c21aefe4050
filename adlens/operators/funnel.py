"""Funnel reports: the nine funnel measures summed by one or more dimensions.

Every report is one aggregation with a partial (map-side) phase, so a hot key
such as a dominant app or city never gathers its rows in one task. Measures
come from :mod:`adlens.functions.funnel`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.funnel import MEASURES, measure_columns, measure_sums, resum
from adlens.functions.ids import raw_id
from adlens.functions.labels import OTHER, device_label, os_label
from adlens.schema import FUNNEL_INPUTS


def funnel_report(df: DataFrame, keys: list[str], rules: str = "report") -> DataFrame:
    """Sum the funnel measures per group of ``keys`` (exact values, no trimming).

    Groups whose measures are all zero are kept.
    """
    return df.groupBy(*keys).agg(*measure_sums(rules))


def location_report(df: DataFrame) -> DataFrame:
    """Funnel by province and city."""
    return funnel_report(df, ["provincename", "cityname"])


def channel_report(df: DataFrame) -> DataFrame:
    """Funnel by ad platform provider, the channel of an event."""
    return funnel_report(df, ["adplatformproviderid"])


def device_report(df: DataFrame) -> DataFrame:
    """Funnel by device type code, labelled after grouping."""
    rep = funnel_report(df, ["devicetype"])
    return rep.select("devicetype", device_label(F.col("devicetype")).alias("device"), *MEASURES)


def network_report(df: DataFrame) -> DataFrame:
    """Funnel by network connection name, exact and case-sensitive."""
    return funnel_report(df, ["networkmannername"])


def carrier_report(df: DataFrame) -> DataFrame:
    """Funnel by carrier name, exact."""
    return funnel_report(df, ["ispname"])


def os_report(df: DataFrame) -> DataFrame:
    """Funnel by operating system code, labelled after grouping."""
    rep = funnel_report(df, ["client"])
    return rep.select("client", os_label(F.col("client")).alias("os"), *MEASURES)


def _app_lookup_key() -> F.Column:
    """The app ID to look up: only events whose logged name is exactly ''."""
    return F.when(F.col("appname") == "", F.col("appid"))


def _resolve_media(partial: DataFrame, apps: DataFrame) -> DataFrame:
    """Name pre-aggregated ``(appname, lookup)`` groups and re-add them per app."""
    names = apps.select(F.col("appid").alias("lookup"), F.col("appname").alias("dict_name"))
    named = partial.join(names, "lookup", "left").select(
        F.when(F.col("appname") != "", F.col("appname"))
        .otherwise(F.coalesce(F.col("dict_name"), F.lit(OTHER))).alias("app"),
        *[c for c in partial.columns if c not in ("appname", "lookup")],
    )
    return named


def media_report(df: DataFrame, apps_trimmed: DataFrame) -> DataFrame:
    """Funnel by app: the logged name, else the dictionary name, else '其他'.

    Events are first summed per (logged name, app ID to look up), which
    shrinks the data before the dictionary join; the small result is then
    named with a size-checked broadcast of the dictionary and re-summed per app.
    """
    partial = (df.groupBy(F.col("appname"), _app_lookup_key().alias("lookup"))
               .agg(*measure_sums("report", money_scale=1.0)))
    return _resolve_media(partial, apps_trimmed).groupBy("app").agg(*resum())


def region_counts(df: DataFrame) -> DataFrame:
    """Events per exact (province, city) pair."""
    return (df.groupBy("provincename", "cityname")
            .agg(F.count(F.col("cityname")).alias("ct"))
            .select("ct", "provincename", "cityname"))


def top_regions(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest region groups; ties go to the smaller names.

    The sort is a bounded top-k (``TakeOrderedAndProject``); ranking the k
    survivors needs only those rows.
    """
    order = [F.desc("ct"), F.asc("provincename"), F.asc("cityname")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "provincename", "cityname", "ct")


def event_funnel_measures(df: DataFrame) -> DataFrame:
    """Two rows per event, one per rule set, with the nine measures."""
    def block(rules: str):
        return F.struct(F.lit(rules).alias("rules"), *measure_columns(rules))

    return (df.select("sessionid", *FUNNEL_INPUTS)
            .select("sessionid", F.inline(F.array(block("report"), block("sql")))))


def funnel_totals(df: DataFrame) -> DataFrame:
    """Grand totals under both rule sets, in one aggregation over one scan."""
    def prefixed(rules: str):
        return [c.alias(f"{rules}_{m}") for c, m in zip(measure_sums(rules), MEASURES)]

    totals = df.agg(F.count(F.lit(1)).alias("rows"), *prefixed("report"), *prefixed("sql"))

    def block(rules: str):
        return F.struct(F.lit(rules).alias("rules"), F.col("rows"),
                        *[F.col(f"{rules}_{m}").alias(m) for m in MEASURES])

    return totals.select(F.inline(F.array(block("report"), block("sql"))))


def event_day() -> F.Column:
    """The event day: the first 10 characters of requestdate when they form a date."""
    head = F.substring(F.col("requestdate"), 1, 10)
    valid = (head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
             & F.try_to_date(head, "yyyy-MM-dd").isNotNull())
    return F.when(valid, head)


def daily_location_report(df: DataFrame) -> DataFrame:
    """Funnel by event day, province and city; rows with no valid day share NULL."""
    return (df.withColumn("day", event_day())
            .groupBy("day", "provincename", "cityname").agg(*measure_sums("report")))


def user_report(df: DataFrame) -> DataFrame:
    """Funnel per raw device identifier under the ``sql`` rules.

    Rows without any identifier form one NULL group; the partial aggregation
    keeps that (possibly huge) group from landing whole on one task.
    """
    return df.withColumn("raw_id", raw_id()).groupBy("raw_id").agg(*measure_sums("sql"))


# Reports of the one-pass job and the text form of their keys.
DIMENSION_SETS = [
    ("location", ["provincename", "cityname"]),
    ("channel", ["adplatformproviderid"]),
    ("device", ["devicetype"]),
    ("network", ["networkmannername"]),
    ("carrier", ["ispname"]),
    ("os", ["client"]),
    ("media", ["appname", "lookup"]),
]


def all_dimension_reports(df: DataFrame, apps_trimmed: DataFrame) -> DataFrame:
    """All seven dimension reports from one scan and one wide shuffle.

    One ``GROUPING SETS`` aggregation (an ``Expand`` feeding a partial
    aggregate) computes every report; media groups are keyed by (logged name,
    app ID to look up). The aggregated rows, few by construction, are then
    named from the dictionary in place and re-summed per (report, dim1, dim2),
    which merges media groups that resolve to the same app and leaves every
    other group as it is. Output: ``(report, dim1, dim2, measures)``.
    """
    key_cols = ["provincename", "cityname", "adplatformproviderid", "devicetype",
                "networkmannername", "ispname", "client", "appname", "lookup"]
    base = df.select(*[c for c in key_cols if c != "lookup"], _app_lookup_key().alias("lookup"),
                     *FUNNEL_INPUTS)
    sets = [[F.col(c) for c in cols] for _, cols in DIMENSION_SETS]
    agg = (base.groupingSets(sets, *[F.col(c) for c in key_cols])
           .agg(F.grouping_id().alias("_gid"), *measure_sums("report", money_scale=1.0)))

    def gid_of(cols: list[str]) -> int:
        # grouping_id sets bit (n-1-i) when key i is not grouped.
        gid = 0
        for i, c in enumerate(key_cols):
            if c not in cols:
                gid |= 1 << (len(key_cols) - 1 - i)
        return gid

    def text(c: str) -> F.Column:
        return F.col(c).cast("string")

    app = (F.when(F.col("appname") != "", F.col("appname"))
           .otherwise(F.coalesce(F.col("_dict_name"), F.lit(OTHER))))
    spec = {
        "location": (text("provincename"), text("cityname")),
        "channel": (text("adplatformproviderid"), F.lit("")),
        "device": (device_label(F.col("devicetype")), text("devicetype")),
        "network": (text("networkmannername"), F.lit("")),
        "carrier": (text("ispname"), F.lit("")),
        "os": (os_label(F.col("client")), text("client")),
        "media": (app, F.lit("")),
    }
    report = dim1 = dim2 = None
    for name, cols in DIMENSION_SETS:
        hit = F.col("_gid") == gid_of(cols)
        d1, d2 = spec[name]
        report = F.when(hit, F.lit(name)) if report is None else report.when(hit, F.lit(name))
        dim1 = F.when(hit, d1) if dim1 is None else dim1.when(hit, d1)
        dim2 = F.when(hit, d2) if dim2 is None else dim2.when(hit, d2)
    names = apps_trimmed.select(F.col("appid").alias("lookup"), F.col("appname").alias("_dict_name"))
    named = agg.join(names, "lookup", "left").select(
        report.alias("report"), dim1.alias("dim1"), dim2.alias("dim2"), *MEASURES)
    return named.groupBy("report", "dim1", "dim2").agg(*resum())


def reach_by_location(identified: DataFrame, lg_k: int = 14) -> DataFrame:
    """Events and estimated distinct users per exact (province, city).

    ``identified`` holds ``user_id``. Each group keeps a mergeable HLL sketch
    of at most ``2**lg_k`` slots: small groups are counted from exact hash
    lists, large ones within about ``1.04 / 2**(lg_k/2)`` relative error.
    """
    return (identified.groupBy("provincename", "cityname")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("reach")))


def reach_by_media(identified: DataFrame, apps_trimmed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Events and estimated distinct users per app, named as in the media report.

    Users are first sketched per (logged name, app ID to look up); the
    mergeable HLL sketches are then unioned per resolved app, so raw events
    are never joined with the dictionary.
    """
    partial = (identified.groupBy(F.col("appname"), _app_lookup_key().alias("lookup"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    named = _resolve_media(partial, apps_trimmed)
    return (named.groupBy("app")
            .agg(F.sum("events").alias("events"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach")))
