"""SQL statements of query results, for checking the queries.

``sql/<query>.sql`` states, for a query in :mod:`countwise.jobs` whose result
plain SQL can express, that result as DuckDB SQL over the same tables (views
named after the tables). The test suite runs each one and compares.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    """Names of the queries that have a SQL statement of their result."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of query ``name``'s result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()
