"""DuckDB reference SQL for queries whose result SQL can state, one file per query.

Each file reads the input tables registered as views under their own names. The
files are used to test the Spark jobs; they are not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
