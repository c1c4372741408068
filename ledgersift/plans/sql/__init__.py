"""Reference implementations of the named queries in plain DuckDB SQL.

The statements are written for clarity, not for scale, and the tests compare the Spark results
against them. A file's ``-- uses:`` line lists the other files it depends on. The statements
for the streaming queries are in ``streaming/sql``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parents[2]


@cache
def _load_statements() -> dict[str, str]:
    files = _PACKAGE_ROOT.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    deps = uses_match.group(1).split(", ") if uses_match else []
    return [
        *dict.fromkeys(step for dep in deps for step in _resolve_dependencies(dep)),
        name,
    ]


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _load_statements()


def duckdb_sql(name: str) -> str:
    """Build a self-contained query over views named after the bank's tables."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_load_statements()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
