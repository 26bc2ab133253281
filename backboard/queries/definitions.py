"""Reference implementations of the queries, in plain DuckDB SQL over the exported tables.

The statements are not designed to scale. They share no code with the Spark jobs, and the tests
compare the results of the two. A ``${name}`` placeholder expands to the statement ``name``.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including shared subqueries."""
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def definition(name: str) -> str:
    """Load ``sql/<name>.sql`` and recursively expand its placeholders into subqueries."""
    sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{definition(match[1])})", sql)
