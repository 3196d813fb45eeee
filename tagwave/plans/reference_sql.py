"""DuckDB statements that state what some named queries return.

Each ``sql/<name>.sql`` file computes the query of the same name over the
service's tables registered as views under their table names, with the
default parameters.  The test suite runs them against the Spark queries.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def statement(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
