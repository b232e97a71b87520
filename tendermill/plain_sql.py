"""Plain SQL reference implementations of the queries, for validating results on data that fits one machine.

The queries use DuckDB's dialect and live in the `sql` folder next to each query's code. They are
written to be obviously correct rather than fast, and read the tables of a data folder by name.
A `$name` placeholder refers to the result of the query with that name.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


def find_sql_files(roots: Sequence[Path] = (PACKAGE_ROOT,)) -> dict[str, Path]:
    """Return the SQL files under the given package folders, keyed by query name."""
    return {
        file.stem: file for root in roots for file in sorted(root.glob("*/sql/*.sql"))
    }


def render_sql(name: str, roots: Sequence[Path] = (PACKAGE_ROOT,)) -> str:
    """Return the named query with its dependencies recursively inlined as subqueries."""
    files = find_sql_files(roots)

    def expand_query(query_name: str) -> str:
        return re.sub(
            r"\$([a-z_]+)",
            lambda match: f"(\n{expand_query(match[1])})",
            files[query_name].read_text(),
        )

    return expand_query(name)
