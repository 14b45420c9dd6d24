"""Plain SQL statements of what some jobs return, for checking them.

Each ``sql/<job>.sql`` file states a job's result in standard SQL over the
input tables, registered as views under their table names (``state_daily``,
``county_daily``, ``county_population``, ``population_payloads``).  The tests
run these statements in DuckDB and compare the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("panelstats.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(job: str) -> str:
    """The SQL text stating what ``job`` returns."""
    return (resources.files("panelstats.plans") / "sql" / f"{job}.sql").read_text()
