"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "ad_events", "bid_log_lines", "app_dict_lines", "stop_words", "area_cache",
    "geocode_responses", "playlists", "playlist_songs", "person_nodes", "person_links",
    "profile_store",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"first differing row: spark {a} vs duckdb {b}"
