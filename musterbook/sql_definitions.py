"""Reference implementations of each job in plain DuckDB SQL.

The statements live in the ``sql`` folder beside each job. They favour readability over
scalability, so they serve as documentation and as an independent check on the Spark plans.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_sql_definition(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query over the source tables, inlining its dependencies as CTEs."""
    paths = {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        statements[current] = paths[current].read_text(encoding="utf-8")
        dependencies[current] = sorted(
            paths.keys() & _TABLE_NAME_PATTERN.findall(statements[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in statements
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
