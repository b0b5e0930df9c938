"""Reference SQL for the queries a plain SQL statement can state.

Each ``sql/<query>.sql`` file computes the same result as the Spark job of that
name, written in portable SQL over the raw tables registered as views under
their table names. The test suite runs them in DuckDB and compares results,
an independent check of the DataFrame plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files("riskloom.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    folder = resources.files("riskloom.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
