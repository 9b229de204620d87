"""DuckDB SQL stating what a job returns, one ``<job>.sql`` file per job.

The SQL reads views named after the raw tables and is used by the tests
as an independent statement of each job's result.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
