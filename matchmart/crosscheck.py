"""Independent DuckDB SQL reference implementations used to test the queries.

Each file is in the ``sql`` directory next to its query's code and reads the raw tables by name.
The SQL favours readability over performance. A ``$name`` placeholder expands to ``name.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL implementation."""
    return name in _SQL_FILES


def get_sql(name: str) -> str:
    """Return the reference SQL for the named query, with all placeholders expanded."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace every ``$name`` placeholder with the corresponding subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"({get_sql(name)})" for name in template.get_identifiers()}
    )
