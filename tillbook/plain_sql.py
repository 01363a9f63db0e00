"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each file is named after its query and stored in the `sql` folder next to the query's module. The SQL
favours clarity over scalability; the tests check every query's result against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
