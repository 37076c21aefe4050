"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is written for DuckDB over the raw tables,
registered as views under their table names. Tests run both engines on the
same folder and compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map each query name with reference SQL to that SQL text."""
    folder = resources.files("adlens.plans") / "sql"
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
