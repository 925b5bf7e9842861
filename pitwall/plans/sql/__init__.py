"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is the body of one query; it reads the raw delivery
tables under their dataset names and the shared definitions of
``processed_tables.sql``, which derive the final stored tables directly from
the raw rows.  Tests run both and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
PRELUDE = "processed_tables"


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """Full SQL text for ``name``: the shared definitions, then its own query."""
    prelude = (_DIR / f"{PRELUDE}.sql").read_text()
    body = (_DIR / f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body
