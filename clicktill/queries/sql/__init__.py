"""DuckDB SQL reference implementations of the exact queries, used by tests to verify results.

The statements favour readability over performance. ``{{name}}`` expands to the named statement.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_statement(match[1])})", template)
