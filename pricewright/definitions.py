"""Reference SQL definitions of the job outputs.

Each ``sql/<name>.sql`` file next to the jobs defines one result as a straightforward DuckDB query that is not
optimized for scale. The jobs never run these queries; the tests compare job output against them. A ``-- uses:``
directive lists a file's dependencies in order; ``x as y`` exposes ``x`` to later ones under the alias ``y``. A
dependency that conflicts with such an alias is listed in an ``-- apart:`` directive and gets its own CTE scope.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_APART_DIRECTIVE = re.compile(r"^-- apart: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, covering both jobs and shared intermediate steps."""
    return sorted(_find_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        if (alias or source) in ctes:
            return
        sql = sql_files[source].read_text(encoding="utf-8")
        for line in _USES_DIRECTIVE.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.update(
            {
                dependency: f"{build_query(dependency)}\n"
                for dependency in _APART_DIRECTIVE.findall(sql)
            }
        )
        ctes[alias or source] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
