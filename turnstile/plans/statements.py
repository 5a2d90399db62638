"""Reference DuckDB SQL that defines each plan's expected output, independently of the Spark implementation.

Each file in `sql/` holds one query, which can reference the input tables and other queries by name.
The tests compare each plan's output with that of the statement of the same name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources


def build_sql_statements() -> dict[str, str]:
    """Map each query name to a self-contained SQL statement that includes its dependencies as CTEs."""
    sql_dir = resources.files(__package__) / "sql"
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
    }
    dependencies = {
        name: sorted(set(re.findall(r"(?:FROM|JOIN) (\w+)", sql)) & queries.keys())
        for name, sql in queries.items()
    }
    ctes_by_query: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        ctes_by_query[name] = [
            *dict.fromkeys(
                cte for dep in dependencies[name] for cte in ctes_by_query[dep]
            ),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in ctes)
        + f"\nSELECT * FROM {name}"
        for name, ctes in ctes_by_query.items()
    }
