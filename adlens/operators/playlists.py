"""Playlists and their songs from a relational source: details and author rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def playlist_song_details(playlists: DataFrame, songs: DataFrame) -> DataFrame:
    """Each song entry of an existing playlist, with the playlist's title, creator and date."""
    lists = playlists.select(F.col("id").alias("gedan_id"), "title", "creator", "created_at")
    return songs.join(lists, "gedan_id").select(
        "entry_id", "gedan_id", "title", "creator", "created_at", "song_author", "song_name")


def songs_per_author(playlists: DataFrame, songs: DataFrame) -> DataFrame:
    """Non-NULL song names per exact author over entries of existing playlists.

    Entries are counted per (playlist, author) first, then kept when the
    playlist exists (playlist ids are unique, so the inner join is a semi
    join); a dominant author costs one row per playlist, not per entry.
    """
    per_list = (songs.groupBy("gedan_id", "song_author")
                .agg(F.count("song_name").alias("song_count")))
    ids = playlists.select(F.col("id").alias("gedan_id"))
    return (per_list.join(ids, "gedan_id", "left_semi")
            .groupBy("song_author").agg(F.sum("song_count").cast("bigint").alias("song_count")))


def top_song_authors(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` authors with most songs; ties go to the smaller author, NULL first."""
    order = [F.desc("song_count"), F.asc_nulls_first("song_author")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "song_author", "song_count")
