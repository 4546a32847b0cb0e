"""Reference SQL for the queries, for checking the Spark plans against an independent engine.

Each query with a reference lives in ``plans/sql/<query name>.sql``. The SQL is
written for DuckDB over the stored tables registered as views under their own
names, with the session time zone set to UTC.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
