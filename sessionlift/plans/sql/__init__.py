"""Reference DuckDB queries over the input tables that define the expected results of the deterministic jobs.

The queries share no code with the Spark jobs and are not designed to scale. Each ``<job>.sql`` contains a single
query, which may reference the CTEs in ``shared/``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _load_statements(subdir: str = "") -> dict[str, str]:
    entries = files(__name__).joinpath(subdir).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in entries
        if entry.name.endswith(".sql")
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_load_statements())


def expected_sql(job: str) -> str:
    """Return a job's reference query, with the shared and other job queries it depends on prepended as CTEs."""
    statements = _load_statements("shared") | _load_statements()
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements and name not in dependencies:
                resolve_dependencies(statements[name])
                dependencies[name] = statements[name]

    resolve_dependencies(statements[job])
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in (dependencies | {job: statements[job]}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {job}"
