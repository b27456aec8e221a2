"""Reference implementations of the queries, in DuckDB SQL over the tables of a data folder.

The statements live in the `sql` folder next to each query. They favour readability over
performance, and the tests compare the Spark results against them. A `-- uses: a, b` line declares
dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists. Estimates and fitted models have none."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the SQL for a query or one of its subqueries, including its dependencies."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        directives = re.findall(r"^-- uses: (.*)", statement, re.MULTILINE)
        for name in re.findall(r"\w+", " ".join(directives)):
            body = _SQL_FILES[name].read_text()
            collect_dependencies(body)
            ctes.setdefault(name, body)

    collect_dependencies(sql)
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql
