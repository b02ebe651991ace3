"""DuckDB statements of what the jobs return, one ``<job>.sql`` file per job.

They state each result in plain SQL over views named after the input tables
(``parking_tickets``, ``shot_logs``, ``players``), so a second engine can cross-check
the Spark jobs.  Jobs whose result depends on a model fit, a sample or a stream have
no statement here.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_result_sql() -> dict[str, str]:
    """Every statement, keyed by job name."""
    files = resources.files(__package__).iterdir()
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in sorted(files, key=lambda f: f.name) if f.name.endswith(".sql")}
