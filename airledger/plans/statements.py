"""Reference DuckDB SQL queries that the tests use to verify each job's output.

The queries in ``sql/`` favour clear correctness over performance. They read the raw tables
by name, can reference each other, and omit the audit timestamp.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _collect_sql_dependencies(name: str, queries: dict[str, str]) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if dependency not in queries and has_statement(dependency):
            _collect_sql_dependencies(dependency, queries)
    queries[name] = sql
    return queries


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_sql_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
