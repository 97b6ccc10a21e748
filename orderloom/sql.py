"""DuckDB reference queries that define each job's expected output independently of Spark.

Each query is stored in a ``.sql`` file next to its job and named after what it computes. A query
declares its dependencies in a ``-- uses:`` line. The tests compare every job with its query.
"""

import re
from functools import cache
from pathlib import Path


def build_statement(name: str) -> str:
    """Build the query ``name`` with its dependencies prepended as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def statement_names() -> list[str]:
    return sorted(_load_sql_files())


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = " ".join(
        re.findall(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            [*(cte for dep in dependencies for cte in _resolve_dependencies(dep)), name]
        )
    )
