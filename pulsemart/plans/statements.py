"""DuckDB reference queries that define the expected plan results independently of the Spark code.

Each statement is a ``.sql`` file next to its plan. It reads the input tables by name and assumes the
default dates. Lines like ``-- with: first, second as other`` declare its dependencies on other statements.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- with: (.+)\n", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return all statement names. A statement named after a plan defines that plan's full expected result."""
    return list(_files())


def build_statement(name: str) -> str:
    """Build a self-contained query by recursively inlining the statement's dependencies as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split(" as ")
        for line in _DEPENDENCY_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{build_statement(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_DEPENDENCY_PATTERN.sub('', sql)})\n"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
