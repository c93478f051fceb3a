"""DuckDB reference queries for cross-checking the results of the Spark jobs.

Each query is stored in the ``sql`` directory next to its job and reads the decoded tables that
``operators/sql/decoded_tables.sql`` derives from the input tables.
"""

from collections.abc import Callable
from importlib import resources


def _read_sql(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def with_decoded_tables(select_sql: str) -> str:
    """Prepend the decoded table definitions to a query, so it runs against views named after the input tables."""
    return f"{_read_sql('fallwatch.operators', 'decoded_tables')}SELECT * FROM (\n{select_sql})"


def duckdb_sql(query: Callable) -> str:
    """Return the equivalent DuckDB SQL for a (spark, data_dir) query function, looked up by the function's name."""
    package, _, _ = query.__module__.rpartition(".")
    return with_decoded_tables(_read_sql(package, query.__name__))
