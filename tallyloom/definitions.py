"""Reference SQL definitions that the tests use to validate the Spark queries.

Each definition is a DuckDB statement over the input tables, stored in the ``sql`` directory next to
its query. Definitions are written for clarity rather than scale. A ``$name`` placeholder expands to
the named definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether query ``name`` has a SQL definition; estimates and models do not."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the SQL for query ``name``, expanding placeholders recursively."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_definition(match[1])})", statement
    )
