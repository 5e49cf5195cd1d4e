"""Reference SQL definitions for the queries with exact results.

The ``sql`` folder of each package holds one DuckDB statement per result, written for clarity
rather than performance. Tests compare the Spark jobs against them. A statement includes another
as a subquery by referencing its name in braces.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def expand_includes(statement: str) -> str:
    """Recursively expand each ``{name}`` include into a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_definition(match[1])})", statement
    )


def load_definition(name: str) -> str:
    """Load a definition as self-contained SQL over views named after the input tables."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
