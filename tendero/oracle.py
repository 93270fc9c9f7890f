"""Reference SQL stating what some queries return.

Each ``<name>.sql`` file beside a report's module is DuckDB SQL over the
warehouse tables registered as views under their own names; the tests compare
the Spark result of the query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}
