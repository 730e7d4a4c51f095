"""Plain SQL statements of what some jobs compute, kept beside their code.

Each `<name>.sql` file states, for a DuckDB-compatible engine over the stored
tables registered as views under their own names, what the job of that name
returns with its default parameters. They serve as an independent statement
of the rules for testing, not as the implementation.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_for(name: str) -> str:
    return sql_files()[name].read_text(encoding="utf-8")
