"""Load the reference SQL statements stored alongside the queries.

Every statement can reference the CTEs in ``typed_tables.sql``. A ``-- uses: a, b`` directive on
the first line also includes ``a.sql`` and ``b.sql`` as CTEs.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses: "


def get_sql_path(query: Callable | str) -> Path:
    """Return the path of the SQL file for a query function or statement name."""
    if isinstance(query, str):
        return next(_SQL_DIR.glob(f"*/{query}.sql"))
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _read_with_dependencies(path: Path) -> dict[str, str]:
    sql = path.read_text(encoding="utf-8")
    dependencies = {}
    if sql.startswith(_USES_DIRECTIVE):
        for name in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(", "):
            dependencies |= _read_with_dependencies(get_sql_path(name))
    return dependencies | {path.stem: sql}


def build_sql_statement(query: Callable | str) -> str:
    """Build a complete DuckDB statement that reads from views named after the Parquet tables."""
    path = get_sql_path(query)
    ctes = "".join(
        f", {name} AS (\n{sql})" for name, sql in _read_with_dependencies(path).items()
    )
    return f"{get_typed_tables_cte()}{ctes}\nSELECT * FROM {path.stem}"


def get_typed_tables_cte() -> str:
    """Return the ``WITH`` clause that every statement starts with."""
    return (_SQL_DIR / "typed_tables.sql").read_text(encoding="utf-8").rstrip()
