"""Reference SQL in the DuckDB dialect, used to verify query results independently.

Each package keeps its statements in ``sql/`` next to its ``queries`` module. Statements reference the input
tables by name, and a ``$name`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _list_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    sql = _list_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"({load_statement(match[1])})", sql)
