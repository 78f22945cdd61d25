"""Reference DuckDB SQL for cross-checking query results on a small extract.

Each ``sql/<name>.sql`` file in this package contains one SELECT, which may reference the input tables and
the other files by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _resolve_dependencies(query: str) -> list[str]:
    """Return the SQL files that ``query`` depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(statements()[name]), name]
        )
    )


def build_standalone_sql(query: str) -> str:
    """Prepend the dependencies of ``query`` as CTEs, so that it needs only the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


def sql_for(name: str) -> str:
    """Return standalone SQL for the file called ``name``."""
    return build_standalone_sql(statements()[name])
