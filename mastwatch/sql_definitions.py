"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the ``sql`` directory next to its query and is written for clarity, not for scale.
The tests compare the Spark results against them. ``terms.sql`` defines their shared CTEs.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement to make it self-contained."""
    ctes = files("mastwatch").joinpath("terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"


def sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or ``None`` if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package).joinpath("sql", f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
