"""Reference DuckDB queries that define the expected output of each job.

Each package keeps its statements in a ``sql`` folder, one file per result. They are written for
clarity rather than scale, and the tests compare the Spark jobs against them. A statement can
reference input tables and other statements by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load the SQL text of each statement, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_standalone_query(name: str) -> str:
    """Build a single query over the input tables, with the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _dependency_order(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    upstream = (
        dep
        for source in dict.fromkeys(sources)
        if source in statements()
        for dep in _dependency_order(source)
    )
    return list(dict.fromkeys([*upstream, name]))
