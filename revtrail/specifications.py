"""DuckDB reference queries that define each job's expected output for the tests.

Each query is stored in the ``sql`` folder next to its job and is named for what it computes. A ``${name}`` placeholder
includes another query as a subquery. Queries read the input tables through views of the same name.
"""

import re
from functools import cache
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def get_specification(name: str) -> str:
    """Return the named reference query with all includes expanded."""
    return _INCLUDE.sub(
        lambda match: f"(\n{get_specification(match[1])}\n)",
        _load_sql_statements()[name],
    )


def has_specification(name: str) -> bool:
    """Return whether the named reference query exists. Estimates, samples and models have none under their own name."""
    return name in _load_sql_statements()


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_folders = (package / "sql" for package in files("revtrail").iterdir())
    sql_files = (
        sql_file
        for folder in sql_folders
        if folder.is_dir()
        for sql_file in folder.iterdir()
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8").strip()
        for sql_file in sql_files
    }
