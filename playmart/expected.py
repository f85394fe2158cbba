"""Reference SQL for the named queries, used to validate their results against DuckDB.

Each statement lives in the sql directory of its query's package and references the feed tables by name. The
statements favor clarity over performance and share the definitions in definitions.sql.
"""

from collections.abc import Callable
from importlib.resources import files


def _sql_file_path(query: Callable):
    package = query.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{query.__name__}.sql"


def has_expected_sql(query: Callable) -> bool:
    return "." in query.__module__ and _sql_file_path(query).is_file()


def with_shared_definitions(statement: str) -> str:
    """Wrap a SQL statement in a subquery and prepend the shared definitions."""
    definitions = (files("playmart") / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}\nSELECT * FROM (\n{statement}\n)"


def expected_sql(query: Callable) -> str:
    """Return the reference SQL for a query function, including the shared definitions."""
    return with_shared_definitions(_sql_file_path(query).read_text(encoding="utf-8"))
