"""Reference SQL implementations of the queries, for DuckDB.

Each ``.sql`` file in this package defines one query's expected result, written for clarity rather than
scale. The tests compare the Spark jobs against them. A file can reference the input tables by name, as well
as any dependencies it declares on a line starting with ``-- uses:``.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_ROOT = Path(__file__).parent


def load_reference_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement for ``<name>.sql``, with its dependencies as leading CTEs."""
    sql_files = {
        file.stem: file
        for directory in (_SQL_ROOT, *extra_dirs)
        for file in directory.rglob("*.sql")
    }

    def resolve_dependencies(query_name: str) -> Iterator[tuple[str, str]]:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses:(.*)", sql, re.MULTILINE):
            for dependency in dependencies.split(","):
                yield from resolve_dependencies(dependency.strip())
        yield query_name, sql

    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in dict(resolve_dependencies(name)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
