"""Reference definitions of the queries in plain DuckDB SQL.

The statements are stored in the ``sql`` directory next to each query's code. They favor clarity
over speed, and the tests validate the Spark jobs against them. ``{{name}}`` includes ``name.sql``
as a subquery, and ``{{name a=b}}`` does the same with statement ``b`` substituted for ``a``.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)([\w\s=]*)\}\}")


def has_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates and fitted models have none."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(statement: str, overrides: Mapping[str, str] | None = None) -> str:
    """Recursively replace the include placeholders in ``statement`` with subqueries."""

    def render_subquery(match: re.Match) -> str:
        merged_overrides = {
            **(overrides or {}),
            **dict(pair.split("=") for pair in match[2].split()),
        }
        path = _SQL_FILES[merged_overrides.pop(match[1], match[1])]
        return (
            f"(\n{expand_includes(path.read_text(encoding='utf-8'), merged_overrides)})"
        )

    return _INCLUDE_PATTERN.sub(render_subquery, statement)
