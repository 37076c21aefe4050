"""Reading the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import ID_COLUMNS
from adlens.schema import AD_LOG_FIELDS

# Columns whose every use already reads NULL as its sentinel: the identifier
# tests treat NULL as '' and the coordinate and keyword parsers treat NULL as
# empty text. Leaving them out of the restoring projection matters for speed:
# the optimizer rewrites filters over these columns once per combination of
# aliases, and fifteen aliased identifiers make that combinatorial.
NULL_SAFE_COLUMNS = frozenset(ID_COLUMNS) | {"long", "lat", "keywords"}


def restore_sentinels(df: DataFrame, every_column: bool = False) -> DataFrame:
    """Replace NULL with the log's missing-value sentinels: '' for text, 0 for numbers.

    Ingest never produces NULL, so every downstream rule can compare with ''
    and 0. Tables written by other tools may hold NULL; this puts them back in
    the same shape. Only columns present in ``df`` are touched, so it can run
    after a projection and column pruning still reaches the scan. Identifier,
    coordinate and keyword columns keep NULL; every rule reading them treats
    NULL as empty, unless ``every_column`` is set (for output of the table itself).
    """
    present = set(df.columns) - (frozenset() if every_column else NULL_SAFE_COLUMNS)
    fixed = []
    for name, kind in AD_LOG_FIELDS:
        if name not in present:
            continue
        default = F.lit("") if kind == "s" else (F.lit(0) if kind == "i" else F.lit(0.0))
        fixed.append((name, F.coalesce(F.col(name), default)))
    return df.withColumns(dict(fixed)) if fixed else df


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan the Parquet event table with sentinels restored.

    Later projections and filters are pushed into the Parquet scan by Catalyst.
    """
    return restore_sentinels(spark.read.parquet(path))
