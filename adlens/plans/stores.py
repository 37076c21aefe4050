"""Named queries that write keyed stores and return their content.

Stores are created under the session's shared checkpoint folder unless a
location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import stores
from adlens.plans import profiles, tables
from adlens.session import scratch_path
from adlens.sources.store import KeyedStore

DEFAULT_NAMESPACE = "app_dict"


def publish_app_dict(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Publish the app dictionary to a key-value store, one key per app ID."""
    store = KeyedStore(spark, store_path or scratch_path(spark, "app-store"), ["appid"])
    return stores.publish_app_dict(store, tables.apps(spark, base_dir))


def publish_app_dict_hash(spark: SparkSession, base_dir: str, store_path: str | None = None,
                          namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish the app dictionary as fields of one named map in the store."""
    store = KeyedStore(spark, store_path or scratch_path(spark, "app-hash-store"),
                       ["namespace", "appid"])
    return stores.publish_app_dict(store, tables.apps(spark, base_dir), namespace=namespace)


def open_profile_store(spark: SparkSession, base_dir: str, store_path: str | None = None) -> KeyedStore:
    """The profile store at ``store_path``, seeded from the folder's ``profile_store`` table if new."""
    store = KeyedStore(spark, store_path or scratch_path(spark, "profile-store"), ["user_id", "day"],
                       partition_by="day")
    if store.read() is None:
        seed = tables.table(spark, base_dir, "profile_store").select("user_id", "day", "tags")
        store.commit(seed.dropDuplicates(["user_id", "day"]), note="seed")
    return store


def daily_profile_upsert(spark: SparkSession, base_dir: str, day: str | None = None,
                         store_path: str | None = None) -> DataFrame:
    """Write the day's profiles into the profile store and return the whole store."""
    store = open_profile_store(spark, base_dir, store_path)
    daily = profiles.daily_profiles(spark, base_dir, day)
    return stores.upsert_daily_profiles(store, daily, note=f"day {day}")
