"""Reference implementations of the queries in DuckDB SQL, over the same tables.

Tests compare ``NAME.sql`` with the query or streaming job of the same name. Each file declares its
dependencies, which are other queries or files in ``shared``, in a ``-- uses: a, b`` line.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses: "


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query or shared definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_definitions(name: str) -> dict[str, str]:
    """Return the SQL for a definition and its transitive dependencies, keyed by name in topological order."""
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    definitions = {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                definitions |= _resolve_definitions(dependency)
    return definitions | {name: sql}
