"""Reference SQL that defines each query's expected result.

Next to each job, ``sql/<query>.sql`` holds an equivalent DuckDB query that is not optimized for scale.
These files document the queries, and the tests compare Spark's results against them. A file can declare dependencies
with a line such as ``-- uses: silver_listings, bronze_csv_load AS raw_listings``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_equivalent_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``. Approximate queries and models have none."""
    return name in _find_sql_files()


def load_equivalent_sql(name: str) -> str:
    """Load the reference SQL for ``name``, inlining its dependencies as common table expressions."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split(" AS ")
        for line in _USES_PATTERN.findall(statement)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_equivalent_sql(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
