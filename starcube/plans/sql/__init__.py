"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each file reads the extracts as views named after their tables. Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
