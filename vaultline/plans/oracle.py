"""Reference SQL, one DuckDB file per query result in plans/sql, used to test the Spark jobs.

The SQL reads the input tables registered as views under their table names
and states each result directly (no year loop, no writes), which makes it an
independent check on the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of plans/sql/<name>.sql."""
    return resources.files("vaultline.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("vaultline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
