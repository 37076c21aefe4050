"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from adlens.session import checkpoint_dir, scratch_path, table_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark).rstrip("/")
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first.startswith(base) and second.startswith(base) and first != second


def test_table_path():
    assert table_path("/data/w", "ad_events") == "/data/w/ad_events.parquet"
