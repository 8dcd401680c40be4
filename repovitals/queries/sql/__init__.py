"""DuckDB SQL reference implementations, used to verify the query results.

Each file contains one statement over the exports, which must be registered under their names. A
``-- uses: a, b`` line makes the statements in ``a.sql`` and ``b.sql`` available as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with its dependencies, ready to run."""
    return prepend_dependencies(_read_sql_file(name))


def prepend_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            dependencies |= _resolve_dependencies(_read_sql_file(name)) | {
                name: _read_sql_file(name)
            }
    return dependencies


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
