"""Reference SQL (DuckDB dialect) stating what each analytic job returns.

Each file is named for the job it describes and reads the input tables as
views under their own names. The tests compare every job with its statement.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
