"""DuckDB reference queries that define each job's expected output independently of the Spark code.

Each query is stored in a `.sql` file next to its job. A `-- uses: a, b` line declares dependencies
on other files, whose results the query reads as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_statement_files()


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_statement_files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
