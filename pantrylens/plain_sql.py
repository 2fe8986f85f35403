"""Reference implementations of the jobs in plain DuckDB SQL, used to test their results.

A job's statement is ``sql/<job>.sql`` in the job's package. It uses the naive approach, such as
comparing all pairs, and shares no code with the job. It reads the source tables by name. It may also
depend on the results of other statements, declared in a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL statement."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build the job's statement as a single query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = (
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    )
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )
