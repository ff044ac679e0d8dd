"""DuckDB statements that state what the reports compute, used as test oracles.

Each ``sql/<name>.sql`` holds the final SELECT of one report. It runs after
the CTE block of ``sql/star_schema.sql``, which cleans the source views and
builds the star schema. Tests run both and compare the rows with the job.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("tillroll.plans") / "sql"


def available() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and p.name != "star_schema.sql")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for report ``name``."""
    star = (_SQL / "star_schema.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text()
    return f"{star}\n{body}"
