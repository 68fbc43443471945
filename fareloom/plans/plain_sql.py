"""Independent reference implementations of the built-in queries in DuckDB SQL.

Each `sql/NAME.sql` file holds one query over views named after the tables. A `$part` placeholder expands to the
common table expressions in `sql/shared/part.sql`, such as feature derivation or tree traversal.
"""

from __future__ import annotations

from importlib import resources
from string import Template

_SQL_FOLDER = resources.files("fareloom.plans") / "sql"


def names() -> list[str]:
    """Return the sorted names of queries that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def load_statement(name: str) -> str:
    """Load a query's SQL and substitute the shared CTEs."""
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text().strip()
        for file in (_SQL_FOLDER / "shared").iterdir()
    }
    return Template((_SQL_FOLDER / f"{name}.sql").read_text()).substitute(shared_ctes)
