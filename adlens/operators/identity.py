"""Which events identify a user, and by which identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.functions.ids import (
    all_ids, has_any_id, has_non_blank_id, id_count, primary_id, raw_id,
)


def identified_events(df: DataFrame) -> DataFrame:
    """Events with at least one identifier that is not exactly '', and how many."""
    return df.where(has_any_id()).select("sessionid", id_count().alias("n_ids"))


def with_primary_id(df: DataFrame) -> DataFrame:
    """Events with a non-blank identifier, with ``user_id`` set to the primary ID.

    The filter tests the identifier columns directly rather than the derived
    ID, which keeps the optimizer's constraint inference cheap.
    """
    return df.where(has_non_blank_id()).withColumn("user_id", primary_id())


def with_all_ids(df: DataFrame) -> DataFrame:
    """Events with a non-blank identifier, with ``user_ids`` listing all of them."""
    return df.where(has_non_blank_id()).withColumn("user_ids", all_ids())


def primary_ids(df: DataFrame) -> DataFrame:
    """``(sessionid, user_id)`` for each event with a non-blank identifier."""
    return with_primary_id(df).select("sessionid", "user_id")


def all_id_lists(df: DataFrame) -> DataFrame:
    """``(sessionid, user_ids)`` for each event with a non-blank identifier."""
    return with_all_ids(df).select("sessionid", "user_ids")


def raw_ids(df: DataFrame) -> DataFrame:
    """``(sessionid, raw_id)`` for every event; NULL when it has no identifier."""
    return df.select("sessionid", raw_id().alias("raw_id"))
