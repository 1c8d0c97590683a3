"""Unoptimized DuckDB SQL reference implementations of each query, using the same input tables.

A SQL file can include another with a `{name}` placeholder.
"""

import re
from pathlib import Path


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name, with includes expanded."""
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\{(\w+)\}", lambda match: expand_includes(match[1]), templates[name]
        )

    return {name: expand_includes(name) for name in templates}
