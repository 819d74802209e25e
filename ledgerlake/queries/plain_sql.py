"""Assemble the DuckDB reference queries in `sql/`, which define expected results and are not tuned for scale.

A file may begin with `-- uses: a, b` to include a.sql and b.sql as CTEs. An entry `a as raw_prices`
shadows that raw table with the result of a.sql for subsequent entries. An entry `(a)` is built as an
isolated subquery, so its raw table overrides apply only within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Build one SQL statement with its dependencies as CTEs. The input tables must be registered under their names."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = next(
            path for folder in folders if (path := folder / f"{cte_name}.sql").exists()
        ).read_text("utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                source, _, raw_table = dependency.strip().partition(" as ")
                if source.startswith("("):
                    ctes[source.strip("()")] = build_statement(
                        source.strip("()"), folders
                    )
                else:
                    add_cte(source)
                if raw_table:
                    ctes[raw_table] = (
                        f"SELECT *, NULL::TIMESTAMP AS consumed_at FROM {source}\n"
                    )
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
