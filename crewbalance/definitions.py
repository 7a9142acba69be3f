"""Reference DuckDB SQL definitions that the tests use to verify job output.

Each `NAME.sql` is located next to the code it describes. It is written for clarity, not for scale, and
may select from the input tables and from any other definition by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _FILES


def definition(name: str) -> str:
    """Return the named definition as a single statement over the input tables."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the definitions that the query depends on, directly or transitively, as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _FILES and name not in dependencies:
                text = _FILES[name].read_text(encoding="utf-8")
                collect_dependencies(text)
                dependencies[name] = text

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{text})"
        for name, text in {**dependencies, "result": query}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
