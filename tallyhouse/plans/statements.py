"""DuckDB reference queries that define each job's expected output independently of Spark.

The queries live in the `sql` directory next to each job and read the input tables as views of the same names.
`@name` in a query is an include directive that expands to the contents of `name.sql`.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent.parent


@cache
def duckdb_statement(name: str) -> str:
    """Return the contents of `name.sql` with its includes expanded recursively."""
    (path,) = _PACKAGE.glob(f"**/sql/**/{name}.sql")
    return re.sub(
        r"@(\w+)",
        lambda match: duckdb_statement(match[1]),
        path.read_text("utf-8").strip(),
    )


def list_jobs_with_statements() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE.glob("**/sql/*.sql"))
