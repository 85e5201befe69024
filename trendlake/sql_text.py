"""Load a query's reference SQL, a readable and testable definition in the DuckDB dialect.

The SQL is stored next to the query's module as ``<query name>.sql``. A ``-- uses: a, b`` directive
includes ``shared_sql/a.sql`` and ``shared_sql/b.sql`` as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared_sql"


def get_standalone_sql(query: Callable) -> str | None:
    """Return self-contained SQL over the input tables, or None if the query has no SQL file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Prepend a CTE for each shared relation that the statement depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Recursively load the shared relations that a statement uses, in dependency order."""
    relations = {}
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            relations |= _resolve_dependencies(sql) | {name: sql}
    return relations
