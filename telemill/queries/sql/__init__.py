"""Independent DuckDB SQL reference implementations of the built-in queries.

The tests compare each query's result with that of its SQL file. A file reads the landed tables by
name and declares any dependencies on other files in a `-- uses:` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_equivalent_sql(name: str) -> bool:
    return files(__package__).joinpath(f"{name}.sql").is_file()


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement with the query and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
        ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
