"""Plain SQL reference implementations of the queries, used to verify their results with DuckDB.

Each statement in `sql/` defines a query's result as simply as possible and is not optimised for scale.
A `-- uses: a, b` directive declares dependencies on other statements, which it reads as tables.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_plain_sql(query_name: str) -> str:
    """Build a self-contained statement with dependencies inlined as CTEs. Expects views named after the tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(query_name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"


def _load_with_dependencies(query_name: str) -> dict[str, str]:
    sql = (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
    statements: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                statements |= _load_with_dependencies(dependency.strip())
    return statements | {query_name: sql}
