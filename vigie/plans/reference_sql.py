"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name in
``vigie.plans`` over the same tables, registered as views under their names.
The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
