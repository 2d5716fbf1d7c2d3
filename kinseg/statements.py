"""Reference implementations of the jobs in DuckDB SQL, used to verify the Spark code independently.

Each ``.sql`` file is stored next to the job of the same name and is written for clarity, not speed. A file may query
the results of other files as tables, and declares those dependencies on its first line as ``-- uses: a, b``.
"""

import re
from pathlib import Path


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.*)", sql_by_name[name])
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            node
            for dep in direct_deps
            for node in (*_resolve_dependencies(dep, sql_by_name), dep)
        )
    )


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements in this package and ``extra_folders`` by name, with dependencies inlined as CTEs."""
    files = [
        file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    ]
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}
    statements = {}
    for name in sql_by_name:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in (*_resolve_dependencies(name, sql_by_name), name)
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return statements
