"""Reference implementations of the queries in DuckDB SQL, used to cross-check their results.

`sql/<query>.sql` defines the expected result of the query with that name, favoring clarity over scalability.
It may reference the shared CTEs in `sql/terms/`, which are prepended as a WITH clause.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


def _load_sql_files(directory: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sorted(directory.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def _collect_ctes(sql: str, templates: dict[str, str], ctes: dict[str, str]) -> None:
    """Recursively add the shared CTEs that `sql` references to `ctes`, in dependency order.

    A template whose name ends in `_of` is parameterized by a relation: `first_copies_of_x` binds `$input` to `x`.
    """
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        prefix, separator, source = name.partition("_of_")
        template = templates.get(f"{prefix}_of" if separator else name)
        if template and name not in ctes:
            body = template.replace("$input", source)
            _collect_ctes(body, templates, ctes)
            ctes[name] = body


@cache
def _load_shared_ctes() -> dict[str, str]:
    return _load_sql_files(files(__package__) / "sql" / "terms")


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that `sql` depends on. The statement references a data directory's tables by name."""
    ctes: dict[str, str] = {}
    _collect_ctes(sql, _load_shared_ctes(), ctes)
    cte_clause = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    statement = f"WITH {cte_clause}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    return statement.replace("$space", r"[\t-\r\x1c-\x1f\x85\p{Z}]")


def load_sql_queries() -> dict[str, str]:
    """Return the complete reference SQL for each query that has one, keyed by query name."""
    return {
        name: with_shared_ctes(sql)
        for name, sql in _load_sql_files(files(__package__) / "sql").items()
    }
