"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

The statements in the `sql` directories favour readability over scalability. A `-- uses: a, b` line declares
a statement's dependencies.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("orderloom.plans", "orderloom.streaming")
    for file in (files(package) / "sql").iterdir()
}


def _collect_with_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    """Add the statement `name` and its transitive dependencies to `statements` in topological order."""
    if name not in statements:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                _collect_with_dependencies(dependency, statements)
        statements[name] = sql
    return statements


def has_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _collect_with_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
