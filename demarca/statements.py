"""Reference SQL queries that define each job's expected output in tests.

A job's reference query is the DuckDB file ``<job>.sql`` next to its module. It favors obvious
correctness over performance, and can reference any other such file by name as if it were a table.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the job's standalone reference query over the input tables, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return build_standalone_query(path.read_text()) if path.exists() else None


def build_standalone_query(query: str) -> str:
    """Prepend the SQL files that ``query`` depends on as common table expressions."""
    sql_paths = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_paths and name not in dependencies:
                body = sql_paths[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in (dependencies | {"result": query}).items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
