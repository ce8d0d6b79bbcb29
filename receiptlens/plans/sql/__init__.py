"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file here computes the same rows as the library query of
that name, written independently for DuckDB over the same Parquet tables
(registered as views under their table names). Tests run both and compare.
Parameters are the queries' defaults (``as_of`` 2021-03-15 12:00:00 UTC, k = 5,
six months), spelled out as literals.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
