"""Reference SQL specs for validating query results with DuckDB.

Each spec is in a `sql` directory next to the code it describes. Specs query the `reviews` and
`meta_data` tables and favor clarity over scalability. A `${name}` placeholder inlines another spec
as a subquery, and `${whitespace}` expands to the characters trimmed during staging.
"""

from pathlib import Path
from string import Template

from reviewloom.functions.cleaning import WHITESPACE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def spec_names() -> list[str]:
    """Return all spec names. A spec named after a query defines that query's expected result."""
    return sorted(_SQL_FILES)


def spec_sql(name: str) -> str:
    """Return the SQL for the named spec with all dependencies inlined."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(statement: str) -> str:
    """Recursively expand the placeholders in a SQL statement."""
    template = Template(statement)
    whitespace_sql = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    return template.substitute(
        {
            name: (
                f"({whitespace_sql})"
                if name == "whitespace"
                else f"(\n{spec_sql(name)})"
            )
            for name in template.get_identifiers()
        }
    )
