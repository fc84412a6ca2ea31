"""SQL statements that state what a job returns, kept beside the job's code.

Each ``<job>.sql`` file is plain SQL over the raw tables (registered as views
under their table names), written independently of the DataFrame code, e.g.
graph results as edge joins rather than list intersections. Tests run them
on DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "plans", Path(__file__).parent / "streaming"]


def sql_for(name: str) -> str | None:
    """The SQL of job ``name``, or None when its result is approximate or
    learned and no SQL can state it."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}
