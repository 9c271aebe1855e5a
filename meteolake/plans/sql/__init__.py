"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` file computes the job of the same name over the landed
tables registered as views under their table names. Tests run both and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
