"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

Each query is stored next to its job as `<job>.sql` and reads the landed tables by name. Tests
compare each job's output with its query. `@name` in a query expands to the subquery in `<name>.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining its subqueries."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
