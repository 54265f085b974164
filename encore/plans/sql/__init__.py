"""Reference SQL for DuckDB, one file per job, stating what the job returns.

Each file reads the project's tables as views named after them.  The SQL is
written as plainly as possible (brute-force pairs, no pre-aggregation), so it
is an independent statement of each job's result, used by the tests.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")
