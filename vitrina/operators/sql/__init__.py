"""Reference SQL, one file per query, stating independently what the query returns.

The files are written for DuckDB over the shop tables registered as views under
their own names.  They are tests of the Spark plans, not part of them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
