"""Ingest of the raw comma-separated bid log.

A line is split on every comma (quotes mean nothing), empty fields are kept,
lines with fewer than 85 fields are dropped and fields past the 85th are
ignored. Numbers that do not parse become 0, so the typed table never holds
NULL.

A line made of exactly 84 commas counts as 84 fields, not 85 empty ones, and
is dropped as too short: fields are counted with a split limited to the line
length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import parse_double, parse_int
from adlens.schema import AD_LOG_FIELDS, N_FIELDS


def parse_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type a DataFrame of raw log lines into the 85-column event table.

    Extra columns of ``lines`` (a line number, say) are dropped.
    """
    fields = F.split(F.col(line_col), ",", -1)
    all_commas = F.col(line_col) == F.lit("," * (N_FIELDS - 1))
    kept = lines.where((F.size(fields) >= N_FIELDS) & ~all_commas)
    kept = kept.select(fields.alias("_f"))
    typed = []
    for pos, (name, kind) in enumerate(AD_LOG_FIELDS):
        raw = F.col("_f")[pos]
        if kind == "i":
            typed.append(parse_int(raw).alias(name))
        elif kind == "d":
            typed.append(parse_double(raw).alias(name))
        else:
            typed.append(raw.alias(name))
    return kept.select(*typed)


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log text files (one event per line) into the typed event table."""
    return parse_log_lines(spark.read.text(path), "value")


def convert_log(events: DataFrame, output: str, mode: str = "errorifexists") -> None:
    """Write the typed event table as Snappy Parquet.

    The default mode fails when the output exists, so a finished ingest is never overwritten.
    """
    events.write.mode(mode).option("compression", "snappy").parquet(output)
