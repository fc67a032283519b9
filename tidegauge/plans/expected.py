"""Reference SQL queries that define each job's expected output, independently of its Spark implementation.

The queries are stored in ``sql/<job module>/``, use the DuckDB dialect, and read views named after the
input tables. The tests compare each job's output with the result of its query.
A ``${name}`` placeholder expands to the query with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("sql/*/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query with the given name exists."""
    return name in _SQL_FILES


def expected_sql(name: str) -> str:
    """Return the named reference query, with placeholders recursively expanded into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
