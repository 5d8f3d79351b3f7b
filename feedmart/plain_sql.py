"""Reference implementations of the built-in queries in plain DuckDB SQL, not optimized for scale.

Each statement is stored in the `sql` directory next to its query and reads the input tables by name. A
`-- uses: a, b` comment line declares dependencies on other statements, whose results it can then read.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Return the named statement with its transitive dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}
    sorter: TopologicalSorter[str] = TopologicalSorter()
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        header = re.search(r"^-- uses: (.+)$", sql_by_name[current], re.MULTILINE)
        dependencies = header[1].split(", ") if header else []
        sorter.add(current, *dependencies)
        pending += dependencies
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in sorter.static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
