"""Minimal DuckDB SQL reference implementations of the named queries, for comparison in tests.

``NAME.sql`` reads the input tables by name, and ``{{other}}`` inlines ``other.sql`` as a subquery.
"""

import re
from pathlib import Path


def statements(*extra_folders: Path) -> dict[str, str]:
    """Return the expanded SQL statements in this package and ``extra_folders``, keyed by name."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        file.stem: file.read_text("utf-8")
        for folder in folders
        for file in folder.glob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
