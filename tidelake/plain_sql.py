"""Reference implementations of the queries in plain DuckDB SQL.

Each package stores these statements in its `sql` directory, named after the query. They favour
clarity over scalability, and the tests compare their results with those of the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def plain_sql(name: str, root: Path = _PACKAGE_DIR) -> str:
    """Load the SQL statement `name`, recursively inlining each `@other` reference as a subquery."""
    paths = [
        path for base in (root, _PACKAGE_DIR) for path in base.glob(f"*/sql/{name}.sql")
    ]
    if not paths:
        raise KeyError(f"there is no SQL statement named {name}")
    return re.sub(
        r"@(\w+)",
        lambda match: f"(\n{plain_sql(match[1], root)})",
        paths[0].read_text(),
    )
