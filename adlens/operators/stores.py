"""Profile and dictionary stores: serialized cells upserted into keyed stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.store import KeyedStore


def serialize_profiles(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """One cell per key: ``tag,weight,tag,weight,...`` sorted by tag in code point order.

    A cell holds one user's distinct tags, so its size is bounded by that
    user's tag vocabulary.
    """
    pairs = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(
        F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(","), p["weight"].cast("string"))),
        ",")
    return profiles.groupBy(*keys).agg(text.alias("tags"))


def upsert_daily_profiles(store: KeyedStore, daily: DataFrame, note: str = "") -> DataFrame:
    """Write a day's profiles into the store: one cell per (user_id, day), others kept."""
    cells = serialize_profiles(daily, ["user_id", "day"]).select("user_id", "day", "tags")
    return store.upsert(cells, note)


def upsert_id_set_profiles(store: KeyedStore, daily: DataFrame, note: str = "") -> DataFrame:
    """Write per-identifier-list daily profiles: one cell per (identifier list, day).

    The store key is the list itself (``user_ids``) with the day, so lists
    that share an identifier stay separate cells.
    """
    cells = serialize_profiles(daily, ["user_ids", "day"]).select("user_ids", "day", "tags")
    return store.upsert(cells, note)


def publish_app_dict(store: KeyedStore, apps: DataFrame, namespace: str | None = None) -> DataFrame:
    """Upsert the dictionary into a shared store, one key per app ID.

    With ``namespace`` the entries are fields of that named map, keyed by
    (namespace, appid); other namespaces are untouched.
    """
    rows = apps.select("appid", "appname")
    if namespace is not None:
        rows = rows.select(F.lit(namespace).alias("namespace"), "appid", "appname")
    return store.upsert(rows)
