"""Reference queries in plain DuckDB SQL for cross-checking the Spark jobs.

Each package keeps these queries in its ``sql`` directory. They favor clarity over scalability and
expect a UTC session. The tests compare their results with those of the Spark jobs.

A query declares its dependencies in a header such as ``-- uses: gold_bars, volume_baseline``.
``-- given: snapshot = topic_end`` substitutes ``topic_end`` for ``snapshot`` in all of them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_texts() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _parse_header(name: str, directive: str) -> list[str]:
    lines = re.findall(
        rf"^-- {directive}: (.*)$", _load_sql_texts()[name], re.MULTILINE
    )
    return [item for line in lines for item in line.split(", ")]


def names() -> list[str]:
    return sorted(_load_sql_texts())


def statement(name: str) -> str:
    """Build the SQL for ``name``, inlining dependencies as CTEs so it reads only input tables."""
    overrides = dict(pair.split(" = ") for pair in _parse_header(name, "given"))
    cte_sql, dependencies, pending = {}, {}, [name]
    while pending:
        cte_name = pending.pop()
        source = overrides.get(cte_name, cte_name)
        if cte_name != name and _parse_header(source, "given"):
            cte_sql[cte_name], dependencies[cte_name] = statement(source), []
        else:
            cte_sql[cte_name], dependencies[cte_name] = _load_sql_texts()[
                source
            ], _parse_header(source, "uses")
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = (
        f"{cte_name} AS (\n{cte_sql[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
