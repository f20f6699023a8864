"""Reference SQL statements for validating job output with DuckDB.

Each statement is stored in the ``sql`` directory next to its job and reads the input tables as
views. A ``$name`` placeholder expands to the statement with that name as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def statement_names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return list(_statement_files())


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders."""
    template = Template(_statement_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
