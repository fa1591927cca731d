"""Reference implementations of the queries in plain DuckDB SQL, which the tests compare results against.

Each package keeps these statements in its ``sql`` directory, one per file. They favour straightforward
SQL, such as self-joins and single windows, over scalability. A ``-- uses:`` line lists the other files
that a statement reads as tables. On that line, ``table=file`` loads a table from a different file, and
the override also applies to the statements listed after it.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def build_statement(name: str, **overrides: str) -> str:
    """Build ``<name>.sql`` with its dependencies inlined as CTEs. ``overrides`` maps table names to other SQL files."""
    ctes: dict[str, str] = {}

    def add_cte(table: str, file: str | None = None) -> None:
        (path,) = _PACKAGE.glob(f"*/sql/{file or table}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE)
        ).split():
            if dependency not in ctes:
                add_cte(*dependency.split("="))
        ctes[table] = sql

    for table, file in (*overrides.items(), (name, name)):
        add_cte(table, file)
    cte_definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}
