"""Reference SQL definitions of job results, in the DuckDB dialect.

Next to each module, ``sql/<function>.sql`` expresses a function's expected result as a simple
query. These definitions document the jobs, and the tests validate job output against them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# Views that definitions can reference, such as the cleaned tables.
SHARED_VIEWS = Path(__file__).parent / "sources" / "sql"


def definition_file(job: Callable) -> Path:
    """Return the path to a function's SQL definition. The file may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def get_sql_definition(job: Callable) -> str:
    """Return a single query over the stored tables equivalent to ``job`` with default arguments."""
    return with_shared_views(definition_file(job).read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the shared views that a query references as CTEs."""
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_view_dependencies(query).items()
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the shared views that a query transitively references, in dependency order."""
    dependencies = {}
    for view_path in sorted(SHARED_VIEWS.glob("*.sql")):
        if re.search(rf"\b{view_path.stem}\b", query):
            sql = view_path.read_text(encoding="utf-8")
            dependencies |= _resolve_view_dependencies(sql) | {view_path.stem: sql}
    return dependencies
