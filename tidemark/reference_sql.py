"""Reference SQL for queries whose result plain SQL can state.

Each file ``<name>.sql`` sits in the ``sql`` folder beside the code of the
job of that name (operators or plans). It computes what that job
returns, over the fleet tables registered as views under their dataset
names. Tests run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tidemark.operators", "tidemark.plans")


def reference_sql(name: str) -> str:
    for package in PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name}")
