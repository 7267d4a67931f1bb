"""Reference queries that define each job's result over the input tables, in DuckDB SQL.

The queries live in the ``sql`` directories next to the jobs, one file per result. They are short
and not designed to scale, which makes them an independent reference to test the jobs against.
A ``-- uses: a, b`` line declares the other results that a query depends on.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def defined_results() -> dict[str, str]:
    """Return the text of every SQL file, keyed by result name."""
    folders = (
        resources.files(f"zonelab.{package}") / "sql"
        for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query for a result, with its dependencies inlined as CTEs."""
    queries = defined_results()
    deps, pending = {}, [name]
    while pending:
        result = pending.pop()
        deps[result] = [
            dep
            for line in _USES_PATTERN.findall(queries[result])
            for dep in line.split(", ")
        ]
        pending += deps[result]
    cte_names = TopologicalSorter(deps).static_order()
    ctes = ",\n".join(f"{cte} AS MATERIALIZED (\n{queries[cte]})" for cte in cte_names)
    return f"WITH {ctes}\nSELECT * FROM {name}"
