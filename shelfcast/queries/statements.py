"""Reference DuckDB SQL for the queries, used to independently verify the Spark results.

A file may start with `-- uses: a, b` to read the results of other files as tables.
"""

import re
from collections.abc import Iterator
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Return a self-contained statement over the raw tables for each SQL file, keyed by name."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_DIR, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> Iterator[str]:
        header = re.match(r"-- uses: (.+)", sql_by_name[name])
        for dependency in header.group(1).split(", ") if header else []:
            yield from resolve_dependencies(dependency)
        yield name

    def build_statement(name: str) -> str:
        ctes = [
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
