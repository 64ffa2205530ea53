"""SQL statements of job results, for checking the jobs against another engine.

Each ``<job>.sql`` file beside this module states, in DuckDB's dialect, what
the job of that name returns, reading the stored tables registered as views
under their own names (``quotes``, ``raw_quotes`` and so on).
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a SQL statement."""
    here = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in here.iterdir()
        if entry.name.endswith(".sql")
    }
