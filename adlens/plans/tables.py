"""Loading the named tables of a warehouse folder.

A warehouse folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import table_path
from adlens.sources.dictionaries import app_dict, app_dict_trimmed, stop_word_set
from adlens.sources.events import read_events
from adlens.sources.raw_log import parse_log_lines


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One named table of the folder, as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed event table with missing-value sentinels restored."""
    return read_events(spark, table_path(base_dir, "ad_events"))


def raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw text log, parsed into the typed event table."""
    return parse_log_lines(table(spark, base_dir, "bid_log_lines"))


def apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app dictionary, verbatim, as the taggers read it."""
    return app_dict(table(spark, base_dir, "app_dict_lines"))


def apps_trimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app dictionary with trimmed fields, as the media report reads it."""
    return app_dict_trimmed(table(spark, base_dir, "app_dict_lines"))


def stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct exact stop words."""
    return stop_word_set(table(spark, base_dir, "stop_words"))
