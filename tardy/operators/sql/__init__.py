"""Reference SQL for DuckDB that states what a query returns, one ``<query>.sql`` file each.

Each file reads the raw tables as views named after them and builds the
result by brute force (the fan-out joins materialised), so the tests can
compare it with the Spark jobs, which use per-order weights instead.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    folder = resources.files(__name__)
    names = sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
    return {name: load_sql(name) for name in names}
