"""Reference SQL of some jobs, kept as ``<job>.sql`` files beside the job modules.

Each statement is plain SQL over views named after the stored tables (as in
DuckDB) and states what the job of the same name returns. Tests run them
against the same tables and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
