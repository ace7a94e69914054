"""Reference SQL queries for validating job results on a second engine.

Each package keeps them in its ``sql`` folder, one file per result. They are written for DuckDB over
views named after an extract's tables, favour clarity over speed, and may reference each other by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    dependencies = [
        dep
        for ref in table_refs
        if ref in definitions()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_sql(name: str) -> str:
    """Build a self-contained query for a result, including its dependencies as CTEs."""
    ctes = [
        f"{dep} AS (\n{definitions()[dep]}\n)" for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
