"""Reference DuckDB queries for the jobs, written against views named after the input tables.

``<job>.sql`` can reference any relation in ``parts`` by name. The queries favor clarity over
performance: they document the jobs and provide the expected results for the tests.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _read_sql_files(directory) -> dict[str, str]:
    sql_files = (file for file in directory.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_files
    }


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_read_sql_files(_SQL_DIR))


def build_statement(job_name: str) -> str:
    """Build a job's SQL statement, including its dependencies as CTEs."""
    queries = _read_sql_files(_SQL_DIR) | _read_sql_files(_SQL_DIR / "parts")
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[name]):
            if relation in queries and relation not in ctes:
                add_cte(relation)
        ctes[name] = f"{name} AS (\n{queries[name]}\n)"

    add_cte(job_name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {job_name}"
