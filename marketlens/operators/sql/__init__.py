"""Reference SQL for the deterministic queries, one file per query.

Each file states in plain SQL (DuckDB dialect, tables as views under their
own names) what the matching Spark job returns. The tests run both and
compare the results row for row.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
