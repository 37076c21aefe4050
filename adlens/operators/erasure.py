"""Deletion requests: removing a person's events and profiles.

A request names one identifier. It covers all identifiers of the same person,
as :func:`adlens.operators.graph.identity_hubs` tells people apart. A
placeholder shared by many devices is nobody's, so a request for it is refused.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import ALL_IDS_PREFIX, PRIMARY_ORDER, all_ids
from adlens.operators.graph import identity_hubs
from adlens.session import saved

# Primary IDs and identifier lists write the same kinds with different prefixes.
KIND_NAMES = {primary: listed for (_, primary), (_, listed) in zip(PRIMARY_ORDER, ALL_IDS_PREFIX)}
# Up to this many lists of identifiers to remove are told to every task (some 30 MB of hashes).
SENT_LISTS = 1_000_000


def listed_id(user_id: Column) -> Column:
    """A primary ID as identifier lists write it; IDs in that form stay as they are."""
    names = F.create_map(*[F.lit(name) for name in chain(*KIND_NAMES.items())])
    kind = F.substring_index(user_id, ": ", 1)
    return F.concat(F.coalesce(names[kind], kind), F.substring(user_id, F.length(kind) + 1, F.length(user_id)))


def without_lists(events: DataFrame, removed: DataFrame) -> DataFrame:
    """The events whose list of identifiers is not among ``removed`` (column ``_ids``)."""
    listed = events.withColumn("_ids", all_ids())
    if removed.count() > SENT_LISTS:
        return listed.join(removed, "_ids", "left_anti").select(*events.columns)
    # Hashes of the lists go to every task. Only events that match one travel to be compared exactly.
    hashes = F.broadcast(removed.select(F.xxhash64("_ids").alias("_hash")).distinct())
    hashed = listed.withColumn("_hash", F.xxhash64("_ids"))
    compared = hashed.join(hashes, "_hash", "left_semi").join(removed, "_ids", "left_anti")
    return hashed.join(hashes, "_hash", "left_anti").select(*events.columns).unionByName(compared.select(*events.columns))


def erase_people(events: DataFrame, stored: DataFrame, requests: DataFrame, out: str, limit: int = 4,
                 hubs: DataFrame | None = None) -> DataFrame:
    """Write what is left without the people in ``requests``, and return the profiles left.

    ``requests`` has a column ``user_id``. ``out`` gets four tables: ``events``
    and ``profiles`` that remain, ``refused`` requests, and ``hubs``, all
    placeholder identifiers found. The inputs stay as they are.

    With fewer events left, a placeholder has fewer partners and could pass for
    a person's own. Give the ``hubs`` of the last run to the next one, and they
    stay placeholders: the same requests then remove nothing more.
    """
    spark = events.sparkSession
    people = saved(identity_hubs(events, limit, hubs), "people")
    people.where("hub").select("id").write.parquet(f"{out}/hubs")
    placeholders = spark.read.parquet(f"{out}/hubs")
    asked = saved(requests.where("user_id is not null").select("user_id", listed_id(F.col("user_id")).alias("id"))
                  .distinct(), "requests")
    asked.join(placeholders, "id", "left_semi").select("user_id").write.parquet(f"{out}/refused")

    # Identifiers that no event carries have no person and cover only themselves.
    granted = asked.join(placeholders, "id", "left_anti").select("id").distinct()
    persons = people.join(granted, "id", "left_semi").select("person").distinct()
    covered = saved(people.join(persons, "person", "left_semi").select("id").unionByName(granted).distinct(), "covered")
    (stored.withColumn("_listed", listed_id(F.col("user_id")))
     .join(covered.withColumnRenamed("id", "_listed"), "_listed", "left_anti")
     .select(*stored.columns).write.parquet(f"{out}/profiles"))

    # Whole events meet the lists to remove once, not once per identifier.
    lists = events.select(all_ids().alias("_ids")).distinct()
    removed = saved(lists.select("_ids", F.explode("_ids").alias("id")).join(covered, "id", "left_semi")
                    .select("_ids").distinct(), "removed-lists")
    without_lists(events, removed).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/profiles")
