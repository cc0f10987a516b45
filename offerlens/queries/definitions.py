"""Reference DuckDB SQL for the queries, used as documentation and to compute expected test results.

A statement reads the input tables by name. It can also read the results of other statements by
declaring them as dependencies in a `-- uses:` line. A `{name}` placeholder inlines that entire
query, which then reads any CTEs that the enclosing statement defines to shadow the input tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _read_statement(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_statement(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a self-contained SELECT for the query, with its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_statement(cte)})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return re.sub(
        r"\{(\w+)\}",
        lambda match: build_sql(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
