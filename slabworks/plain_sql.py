"""Reference DuckDB SQL that defines each query's expected result. Not designed to scale.

The statements are stored in the ``sql`` directory next to each query's code, and the tests compare
query results against them. A statement can reference another by name as if it were a table.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_sql_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_standalone_sql(name: str) -> str:
    """Build the named statement with its dependencies as CTEs, so it reads only input tables."""
    sql_files, sql_by_name = list_sql_files(), {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in sql_files and dependency not in sql_by_name:
                add_with_dependencies(dependency)
        sql_by_name[cte_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
