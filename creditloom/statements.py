"""Reference DuckDB SQL statements for job outputs, querying views named after the raw tables.

They are written for clarity, not speed, and share no logic with the jobs, so tests can compare the
two independently. Each file is stored next to its job. A ``-- uses: a, b AS c`` directive includes other
statements as CTEs, under their file name or the alias that a downstream statement expects.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement's transitive dependencies in topological order, keyed by CTE alias."""
    dependencies = {}
    for line in _USES_PATTERN.findall(_read_sql(name)):
        for entry in line.split(", "):
            dep, _, alias = entry.partition(" AS ")
            dependencies |= _resolve_dependencies(dep) | {alias or dep: dep}
    return dependencies


def build_statement(name: str) -> str:
    """Build a self-contained query with the statement's dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{_read_sql(dep)})"
        for alias, dep in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )
