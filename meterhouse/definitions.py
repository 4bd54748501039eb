"""Reference SQL for validating query results with DuckDB.

Each statement is stored in the ``sql`` directory of its query's package and is written for
clarity, not speed. All of them build on the shared CTEs in ``plans/sql/layers.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def with_layers(statement: str) -> str:
    """Build a complete query by prepending the shared layer CTEs to ``statement``."""
    layers = (files("meterhouse.plans") / "sql" / "layers.sql").read_text(
        encoding="utf-8"
    )
    return f"{layers}\nSELECT * FROM (\n{statement})"


def sql_definition(query: Callable) -> str | None:
    """Return the reference DuckDB SQL over the input tables for a query with default parameters.

    Returns ``None`` for queries with no single expected result, such as estimates and models.
    """
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_layers(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
