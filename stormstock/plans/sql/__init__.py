"""Reference implementations of the named queries in DuckDB SQL.

The statements favor readability over scalability. Tests register the input tables as views of the
same name, run the statements and compare the output with the Spark results. A ``${name}``
placeholder expands to the statement with that name.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including both queries and shared subqueries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load the named SQL statement and recursively inline its dependencies."""
    template = Template(
        (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {dependency: statement(dependency) for dependency in template.get_identifiers()}
    )
