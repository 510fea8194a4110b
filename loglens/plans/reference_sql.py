"""Reference SQL (DuckDB dialect) stating what the checkable queries return.

Each ``<query>.sql`` file beside this module is one statement over the tables
registered as views under their own names.  Tests run it and compare its rows
with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
