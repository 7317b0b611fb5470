"""Independent reference implementations of the named queries, in plain SQL for DuckDB.

The statements expect each snapshot table to be registered as a view of the same name. They are
used to verify the Spark queries, so they favor clarity over performance.
"""

from __future__ import annotations

import re
from pathlib import Path

_QUERIES_DIR = Path(__file__).parent
_VIEWS_DIR = _QUERIES_DIR / "shared"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _QUERIES_DIR.glob("*.sql"))


def select(name: str) -> str:
    """Read a query's SQL, which may reference the views in ``shared/``."""
    return (_QUERIES_DIR / f"{name}.sql").read_text("utf-8")


def resolve_shared_views(sql: str) -> dict[str, str]:
    """Return the shared views that ``sql`` transitively references, in dependency order."""
    views: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        path = _VIEWS_DIR / f"{name}.sql"
        if name not in views and path.exists():
            view_sql = path.read_text("utf-8")
            views |= resolve_shared_views(view_sql) | {name: view_sql}
    return views


def build_statement(name: str) -> str:
    """Build a statement that reads only snapshot tables, inlining shared views as CTEs."""
    body = select(name)
    ctes = [
        f"{view} AS MATERIALIZED (\n{view_sql})"
        for view, view_sql in resolve_shared_views(body).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body
