"""Named queries over playlists and their songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import playlists as pl
from adlens.plans import tables


def _inputs(spark: SparkSession, base_dir: str):
    return (tables.table(spark, base_dir, "playlists"),
            tables.table(spark, base_dir, "playlist_songs"))


def playlist_song_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Song entries joined to their playlists."""
    return pl.playlist_song_details(*_inputs(spark, base_dir))


def songs_per_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs per author across all playlists."""
    return pl.songs_per_author(*_inputs(spark, base_dir))


def top_song_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 authors with most songs across all playlists."""
    return pl.top_song_authors(pl.songs_per_author(*_inputs(spark, base_dir)))
