"""Reference implementations of the queries in DuckDB SQL, over the tables in a data directory.

The statements are written for clarity, not speed, and the tests compare query results against them.
A file's ``-- uses:`` line declares its dependencies: the other files that it reads as tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """List all statement names, including intermediate steps that have no corresponding query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` with all its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _steps(dependency)
    return ctes | {name: sql}
