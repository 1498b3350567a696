"""Reference DuckDB SQL queries that the tests compare with the output of the deterministic jobs.

Each query reads the input tables by name and may use the relations defined in
``shared_relations.sql``.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "shared_relations"


def build_query(name: str) -> str:
    """Build a self-contained SQL statement from the shared relations and the named query."""
    return f"{_read_sql_file(_SHARED_SQL_NAME)}SELECT * FROM (\n{_read_sql_file(name)})"


def list_query_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(set(names) - {_SHARED_SQL_NAME})


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
