"""SQL equivalents of the named queries, for running in DuckDB over views of the input tables.

Each statement is stored in ``{name}.sql`` next to its query. A ``-- uses: a, b`` line declares the other
files it depends on, which are included as common table expressions (CTEs).
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statement(name: str) -> str:
    """Load the named SQL statement with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = Path(__file__).parent.glob(f"*/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependency in (
            dependency
            for line in _USES_PATTERN.findall(sql)
            for dependency in line.split(", ")
        ):
            add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
