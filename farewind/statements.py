"""Load the reference DuckDB SQL that defines each job's expected output, for cross-checking the Spark jobs.

Each statement is stored in a ``.sql`` file next to the code it describes and references the input tables by name.
A ``{{other}}`` placeholder expands to the statement of that name, as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Return the SQL of the named statement, recursively inlining the statements it references."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
