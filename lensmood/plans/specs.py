"""Reference SQL for the named queries, written for DuckDB with the input tables registered as views.

Each query's SQL is in `<query name>.sql` next to its module, and may use the common table
expressions (CTEs) in `shared.sql`. The SQL is written to be easy to verify rather than fast.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to `statement` to make it self-contained."""
    shared_ctes = Path(__file__).with_name("shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"
