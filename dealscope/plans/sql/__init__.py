"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<name>.sql`` file computes the report of the same name over views
named after the source tables; the test suite compares the Spark result
with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one report."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
