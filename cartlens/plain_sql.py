"""Reference implementations of each query in plain DuckDB SQL.

The statements live in a ``sql`` directory next to the code they describe. They are written for
clarity rather than scale, and the tests compare the Spark results against them. A statement
declares its dependencies with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_SQL_ROOT = Path(__file__).parent


def build_statement(name: str, *extra_roots: Path) -> str:
    """Build a single query for the statement ``name``, with its dependencies as CTEs."""
    roots = (_SQL_ROOT, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    statements: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(statement_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
