"""Independent reference implementations of the queries, written as DuckDB SQL over the input tables.

Each package has one ``sql/<name>.sql`` file per query or shared step. A ``-- uses: a, b`` comment declares the
statements that the file depends on and reads as tables.
"""

import re
from functools import cache
from pathlib import Path


def exists(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return the named SQL statement with all of its dependencies included."""
    return prepend_ctes(_find_sql_files()[name].read_text())


def prepend_ctes(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    ctes = {}

    def collect_dependencies(sql_text: str) -> None:
        for names in re.findall(r"^-- uses: (.+)$", sql_text, re.MULTILINE):
            for name in names.split(", "):
                if name not in ctes:
                    body = _find_sql_files()[name].read_text()
                    collect_dependencies(body)
                    ctes[name] = body

    collect_dependencies(sql)
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
