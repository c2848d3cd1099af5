"""Plain SQL statements of what several jobs return.

Each file states one job's result over the raw feed tables (registered as
views under their own names) in portable SQL.  The tests run them on DuckDB
and compare with the Spark job, so every job has a second, independent
formulation of its meaning.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """All SQL statements, keyed by job name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
