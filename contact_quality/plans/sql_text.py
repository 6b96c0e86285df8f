"""DuckDB SQL that states what a query returns, for checking the Spark plans.

The SQL follows the job's step-by-step shape (aggregate, join back, count
per rule) rather than the Spark plans, so it checks them instead of
repeating them.  Each query's statement lives in ``sql/<query>.sql`` and may
use the shared views of ``sql/universe_views.sql``.  A statement starting
with ``#`` continues the shared ``WITH`` list with views of its own.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("contact_quality.plans").joinpath("sql", f"{name}.sql").read_text()


def query_sql(name: str) -> str:
    """A complete DuckDB statement for ``name`` over the input tables."""
    views = _read("universe_views").rstrip()
    body = _read(name).strip()
    recursive = "RECURSIVE " if "reach AS (" in body else ""
    if body.startswith("#"):
        return f"WITH {recursive}{views}\n{body[1:].lstrip()}\n"
    return f"WITH {recursive}{views}\n{body}\n"
