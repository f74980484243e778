"""Reference DuckDB SQL that defines each query's expected output, used to validate the Spark jobs.

Each statement is stored in `sql/<name>.sql` next to the query's code and reads the input tables by
name. It can include another statement as a subquery with a `{{<name>}}` placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load the named SQL statement, recursively expanding its subquery placeholders."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )


def list_sql_definitions() -> Collection[str]:
    return _find_sql_files().keys()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
