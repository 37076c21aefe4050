"""Device identifiers: which columns identify a user, in what order, with what prefix.

Three conventions are in use:

* the primary ID (profiles keyed by one user): the first non-blank identifier
  in ``PRIMARY_ORDER``, written ``<prefix>: <value>``;
* the full ID list (identity graph): every non-blank identifier in
  ``PRIMARY_ORDER`` order, with the ``ALL_IDS_PREFIX`` prefixes;
* the raw ID (per-user funnel report): the first identifier that is not
  exactly ``''``, unprefixed, in ``RAW_ORDER``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import non_blank

# Identifier columns in priority order with their primary-ID prefix.
PRIMARY_ORDER: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OPEN"), ("androidid", "ANDR"),
    ("idfa", "ID"), ("imeimd5", "IM5"), ("macmd5", "MC5"), ("openudidmd5", "OPEN5"),
    ("androididmd5", "ANDR5"), ("idfamd5", "ID5"), ("imeisha1", "IM1"), ("macsha1", "MC1"),
    ("openudidsha1", "OPEN1"), ("androididsha1", "ANDR1"), ("idfasha1", "ID1"),
]

# The same columns and order with the prefixes of the full identifier list.
ALL_IDS_PREFIX: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"),
    ("idfa", "ID"), ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"),
    ("androididmd5", "ADM"), ("idfamd5", "IDM"), ("imeisha1", "IMS"), ("macsha1", "MCS"),
    ("openudidsha1", "ODS"), ("androididsha1", "ADS"), ("idfasha1", "IDS"),
]

# Identifier columns in the raw-ID priority order of the per-user report.
RAW_ORDER: list[str] = [
    "imei", "mac", "idfa", "openudid", "androidid", "imeimd5", "macmd5", "idfamd5",
    "openudidmd5", "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
    "androididsha1",
]

ID_COLUMNS: list[str] = [c for c, _ in PRIMARY_ORDER]


def _prefixed(column: str, prefix: str) -> Column:
    return F.concat(F.lit(prefix + ": "), F.col(column))


def primary_id() -> Column:
    """First non-blank identifier, prefixed; NULL when every identifier is blank."""
    return F.coalesce(*[
        F.when(non_blank(F.col(c)), _prefixed(c, p)) for c, p in PRIMARY_ORDER
    ])


def all_ids() -> Column:
    """Every non-blank identifier, prefixed, in priority order (possibly empty)."""
    return F.array_compact(F.array(*[
        F.when(non_blank(F.col(c)), _prefixed(c, p)) for c, p in ALL_IDS_PREFIX
    ]))


def raw_id() -> Column:
    """First identifier that is not exactly '' in raw-ID order, unprefixed; else NULL."""
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in RAW_ORDER])


def id_count() -> Column:
    """Number of identifier columns that are not exactly ''."""
    total = F.lit(0)
    for c in ID_COLUMNS:
        total = total + F.when(F.col(c) != "", 1).otherwise(0)
    return total.cast("int")


def has_non_blank_id() -> Column:
    """At least one identifier is non-blank (holds more than white space)."""
    cond = F.lit(False)
    for c in ID_COLUMNS:
        cond = cond | non_blank(F.col(c))
    return cond


def has_any_id() -> Column:
    """At least one identifier is not exactly '' (whitespace-only counts)."""
    cond = F.lit(False)
    for c in ID_COLUMNS:
        cond = cond | (F.col(c) != "")
    return cond
