"""Reference SQL for validating query results with DuckDB.

Each package keeps its statements in a ``sql`` directory, one file per result. A statement can
include another with a ``${name}`` placeholder. No Spark job depends on them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_sql(name: str) -> str:
    """Return the expanded SQL for ``name``, which expects views named after the input tables."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL statement named {name}")
    return expand_placeholders(path.read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder in ``sql`` with the named statement."""
    return _PLACEHOLDER_PATTERN.sub(lambda match: get_sql(match[1]), sql)
